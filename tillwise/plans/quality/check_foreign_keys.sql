WITH lines AS (
    SELECT 'order_lines' AS table_name, order_item_id, customer_id, product_id FROM order_lines
    UNION SELECT 'order_line_feed', order_item_id, customer_id, product_id FROM order_line_feed
)
SELECT table_name, order_item_id, 'customer_id' AS column_name, customer_id AS missing_id
FROM lines ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT table_name, order_item_id, 'product_id', product_id
FROM lines ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
