WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount
    FROM (SELECT DISTINCT * FROM order_line_feed WHERE COLUMNS(*) IS NOT NULL)
)
SELECT
    make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
    row_number() OVER (PARTITION BY sent_date ORDER BY sum(amount) DESC, product_id)::INT
        AS revenue_rank,
    product_id,
    product_name,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DECIMAL(31, 2) AS total_revenue
FROM lines JOIN products USING (product_id)
GROUP BY sent_date, product_id, product_name
QUALIFY revenue_rank <= 10
