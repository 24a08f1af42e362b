SELECT
    'customers' AS table_name,
    customer_id AS row_key,
    concat_ws('|', first_name, last_name, email, country, signup_date) AS row_text
FROM customers
UNION ALL
SELECT 'products', product_id, concat_ws('|', product_name, category, unit_price) FROM products
UNION ALL
SELECT
    'orders',
    order_item_id,
    concat_ws('|', order_id, customer_id, product_id, quantity, unit_price_at_order, order_date)
FROM order_lines
