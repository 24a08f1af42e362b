WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
)
SELECT
    strftime(order_date, '%Y-%m') AS order_month,
    count(DISTINCT order_id) AS total_orders,
    sum(amount)::DECIMAL(31, 2) AS total_revenue
FROM lines
GROUP BY order_month
ORDER BY order_month
