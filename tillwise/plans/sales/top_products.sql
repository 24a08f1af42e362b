WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
)
SELECT
    product_id,
    product_name,
    category,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DECIMAL(31, 2) AS total_revenue
FROM lines JOIN products USING (product_id)
GROUP BY ALL
ORDER BY total_revenue DESC, product_id
LIMIT 10
