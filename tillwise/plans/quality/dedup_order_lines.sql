SELECT *
FROM order_lines
QUALIFY order_item_id = min(order_item_id) OVER (PARTITION BY order_id, product_id)
