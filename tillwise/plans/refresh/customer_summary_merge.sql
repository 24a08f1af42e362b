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
    customer_id,
    max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS order_frequency,
    sum(amount)::DECIMAL(31, 2) AS total_monetary_value,
    count(*) FILTER (is_new) AS new_lines
FROM lines
GROUP BY customer_id
