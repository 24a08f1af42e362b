SELECT
    min(order_item_id) AS order_item_id,
    * EXCLUDE (order_item_id),
    count(*) AS entries,
    ((count(*) - 1) * min(quantity * unit_price_at_order::DECIMAL(21, 2)))::DECIMAL(31, 2)
        AS excess_amount
FROM order_lines
GROUP BY ALL
HAVING count(*) > 1
