WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
)
SELECT
    country,
    count(DISTINCT customers.customer_id) AS customer_count,
    count(DISTINCT lines.customer_id) AS buyers,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(amount), 0)::DECIMAL(31, 2) AS total_revenue,
    total_revenue / nullif(buyers, 0) AS revenue_per_buyer
FROM customers LEFT JOIN lines ON customers.customer_id = lines.customer_id
GROUP BY country
