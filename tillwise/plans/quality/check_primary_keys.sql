WITH pooled (table_name, key_value, is_stored) AS (
    SELECT 'orders', order_item_id, true FROM order_lines
    UNION ALL SELECT 'orders', order_item_id, false FROM order_line_feed
    UNION ALL SELECT 'products', product_id, true FROM products
    UNION ALL SELECT 'products', product_id, false FROM product_updates
)
SELECT
    table_name,
    key_value,
    count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS incoming_rows
FROM pooled
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
