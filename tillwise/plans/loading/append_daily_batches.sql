WITH batches AS (
    SELECT
        make_timestamp(epoch_us(sent_at))::DATE AS batch_date,
        count(*) AS batch_rows,
        count(*) FILTER (
            order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL
            OR unit_price_at_order IS NULL OR order_date IS NULL
        ) AS null_rows,
        count(*) FILTER (order_item_id IN (SELECT order_item_id FROM order_lines))
            AS stored_key_rows,
        count(*) FILTER (
            customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
            OR product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
        ) AS orphan_rows
    FROM (SELECT DISTINCT * FROM order_line_feed)
    GROUP BY batch_date
)
SELECT
    *,
    null_rows + stored_key_rows + orphan_rows = 0 AS accepted,
    (SELECT count(*) FROM order_lines)
        + sum(if(accepted, batch_rows, 0)) OVER (ORDER BY batch_date)::BIGINT AS table_rows
FROM batches
