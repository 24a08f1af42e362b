WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
)
SELECT
    (SELECT count(*) FROM customers) AS customer_count,
    (SELECT count(*) FROM products) AS product_count,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    coalesce(sum(amount), 0)::DECIMAL(31, 2) AS total_revenue
FROM lines
