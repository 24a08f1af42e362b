SELECT
    product_id,
    unit_price,
    if(unit_price >= 0, floor(unit_price) + 0.99, NULL)::DECIMAL(10, 2) AS retail_price,
    (retail_price - unit_price)::DECIMAL(10, 2) AS price_change
FROM products
