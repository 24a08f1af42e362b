WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
buyers AS (
    SELECT
        customer_id,
        first_name || ' ' || last_name AS customer_name,
        (DATE '2024-06-30' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS order_frequency,
        sum(amount)::DECIMAL(31, 2) AS total_monetary_value
    FROM customers JOIN lines USING (customer_id)
    GROUP BY customer_id, customer_name
)
SELECT
    * EXCLUDE (customer_name),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_monetary_value) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
