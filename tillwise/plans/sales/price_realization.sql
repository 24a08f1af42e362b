SELECT
    category,
    strftime(order_date, '%Y-%m') AS order_month,
    count(*) AS line_count,
    count(*) FILTER (unit_price_at_order < unit_price) AS lines_below,
    count(*) FILTER (unit_price_at_order > unit_price) AS lines_above,
    sum(quantity * unit_price_at_order::DECIMAL(21, 2))::DECIMAL(31, 2) AS paid_revenue,
    sum(quantity * unit_price::DECIMAL(21, 2))::DECIMAL(31, 2) AS catalog_revenue,
    paid_revenue / nullif(catalog_revenue, 0) AS realization
FROM order_lines JOIN products USING (product_id)
WHERE quantity > 0
GROUP BY category, order_month
