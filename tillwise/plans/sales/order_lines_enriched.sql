SELECT
    order_item_id,
    order_id,
    strftime(order_date, '%Y-%m') AS order_month,
    customer_id,
    first_name || ' ' || last_name AS customer_name,
    country,
    product_id,
    product_name,
    category,
    quantity,
    (quantity * unit_price_at_order::DECIMAL(21, 2))::DECIMAL(21, 2) AS line_amount
FROM order_lines JOIN customers USING (customer_id) JOIN products USING (product_id)
