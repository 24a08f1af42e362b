WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
)
SELECT
    product_id,
    product_name,
    category,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_shipped,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
    coalesce(sum(amount) FILTER (quantity > 0), 0)::DECIMAL(31, 2) AS gross_revenue,
    coalesce(-sum(amount) FILTER (quantity < 0), 0)::DECIMAL(31, 2) AS refunds,
    units_returned / nullif(units_shipped, 0) AS return_rate
FROM lines JOIN products USING (product_id)
GROUP BY product_id, product_name, category
