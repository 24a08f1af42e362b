SELECT DISTINCT
    * EXCLUDE (sent_at),
    CASE
        WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL
            OR unit_price_at_order IS NULL OR order_date IS NULL THEN 'missing'
        WHEN order_item_id IN (SELECT order_item_id FROM order_lines) THEN 'already_stored'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
        WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
        ELSE 'appended'
    END AS status
FROM order_line_feed
