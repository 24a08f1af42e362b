SELECT * FROM order_lines QUALIFY row_number() OVER (ORDER BY order_id, order_item_id) <= 5000
