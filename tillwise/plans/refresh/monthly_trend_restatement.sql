WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount
    FROM (
        SELECT *, false AS is_new FROM order_lines
        UNION
        SELECT * EXCLUDE (sent_at), true
        FROM order_line_feed ANTI JOIN order_lines USING (order_item_id)
        WHERE COLUMNS(*) IS NOT NULL
    )
)
SELECT
    strftime(order_date, '%Y-%m') AS order_month,
    count(DISTINCT order_id) FILTER (NOT is_new) AS orders_before,
    coalesce(sum(amount) FILTER (NOT is_new), 0)::DECIMAL(31, 2) AS revenue_before,
    count(*) FILTER (is_new) AS new_lines,
    count(DISTINCT order_id) AS total_orders,
    sum(amount)::DECIMAL(31, 2) AS total_revenue
FROM lines
GROUP BY order_month
