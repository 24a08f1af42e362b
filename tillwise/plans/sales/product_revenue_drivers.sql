WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
)
SELECT
    product_id,
    product_name,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DECIMAL(31, 2) AS total_revenue,
    CASE WHEN units_sold > 0 THEN total_revenue / units_sold END AS avg_unit_price,
    row_number() OVER (ORDER BY total_revenue DESC, product_id) AS revenue_rank,
    row_number() OVER (ORDER BY units_sold DESC, product_id) AS units_rank,
    sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_id)
        / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share
FROM lines JOIN products USING (product_id)
GROUP BY product_id, product_name
