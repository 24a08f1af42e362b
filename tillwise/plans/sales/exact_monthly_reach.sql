WITH sales AS (
    SELECT
        *,
        strftime(order_date, '%Y-%m') AS order_month,
        min(order_month) OVER (PARTITION BY category, customer_id) AS first_month
    FROM order_lines JOIN products USING (product_id)
)
SELECT
    category,
    order_month,
    count(*) AS line_count,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS buyers,
    sum(count(DISTINCT customer_id) FILTER (order_month = first_month))
        OVER (PARTITION BY category ORDER BY order_month)::BIGINT AS buyers_to_date
FROM sales
GROUP BY category, order_month
