SELECT
    order_item_id,
    line.product_id,
    unit_price_at_order,
    update_id,
    coalesce(version.unit_price, products.unit_price) AS catalog_price,
    (unit_price_at_order - catalog_price)::DECIMAL(11, 2) AS price_gap
FROM order_line_feed AS line
LEFT JOIN products ON products.product_id = line.product_id
LEFT JOIN (FROM product_updates WHERE unit_price IS NOT NULL) AS version
    ON version.product_id = line.product_id AND changed_at <= sent_at
WHERE line.product_id IS NOT NULL AND unit_price_at_order IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, update_id DESC) = 1
