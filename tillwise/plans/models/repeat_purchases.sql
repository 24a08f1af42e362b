WITH openings AS (
    SELECT
        customer_id,
        min(order_date) AS opened,
        min(opened) OVER (PARTITION BY customer_id) AS first_order_date
    FROM order_lines SEMI JOIN customers USING (customer_id)
    GROUP BY customer_id, order_id
)
SELECT
    customer_id,
    first_order_date,
    bool_or(opened - first_order_date BETWEEN 1 AND 60) AS repeated
FROM openings
WHERE first_order_date BETWEEN DATE '2024-03-02' AND DATE '2024-05-01'
GROUP BY customer_id, first_order_date
ORDER BY customer_id
