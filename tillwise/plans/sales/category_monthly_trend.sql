WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
)
SELECT
    ['month_category', 'month', 'category', 'total'][1 + grouping(order_month, category)] AS level,
    order_month,
    category,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS buyers,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DECIMAL(31, 2) AS total_revenue
FROM (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM lines)
JOIN products USING (product_id)
GROUP BY CUBE (order_month, category)
HAVING count(*) > 0
