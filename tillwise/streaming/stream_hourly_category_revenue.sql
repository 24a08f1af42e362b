WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount
    FROM (SELECT DISTINCT * FROM order_line_feed WHERE COLUMNS(*) IS NOT NULL)
)
SELECT
    date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start,
    category,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DECIMAL(31, 2) AS total_revenue
FROM lines LEFT JOIN products USING (product_id)
GROUP BY ALL
