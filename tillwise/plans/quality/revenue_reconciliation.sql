WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
grouped_lines AS (
    SELECT 'overall' AS report, '' AS label, order_id, amount FROM lines
    UNION ALL
    SELECT 'monthly', strftime(order_date, '%Y-%m'), order_id, amount FROM lines
    UNION ALL
    SELECT 'customer', customer_id, order_id, amount FROM lines JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'category', category, order_id, amount FROM lines JOIN products USING (product_id)
),
reports AS (
    SELECT
        report,
        count(DISTINCT label) AS report_rows,
        count(DISTINCT (label, order_id)) FILTER (label IS NOT NULL) AS total_orders,
        coalesce(sum(amount), 0)::DECIMAL(31, 2) AS total_revenue
    FROM (SELECT unnest(['overall', 'monthly', 'customer', 'category']) AS report)
    LEFT JOIN grouped_lines USING (report)
    GROUP BY report
)
SELECT
    *,
    total_orders - (SELECT total_orders FROM reports WHERE report = 'overall') AS order_gap,
    (total_revenue - (SELECT total_revenue FROM reports WHERE report = 'overall'))::DECIMAL(31, 2)
        AS revenue_gap
FROM reports
