SELECT
    order_item_id,
    order_id,
    row_number() OVER (ORDER BY order_date, order_item_id) AS new_item_id,
    1000 + dense_rank() OVER (ORDER BY opened, order_id) AS new_order_id
FROM (SELECT *, min(order_date) OVER (PARTITION BY order_id) AS opened FROM order_lines)
