SELECT
    customer_id,
    first_name || ' ' || last_name AS customer_name,
    max(order_date) AS last_order_date,
    (DATE '2024-06-30' - max(order_date))::INT AS recency_days,
    count(DISTINCT order_id) AS order_frequency,
    sum(quantity * unit_price_at_order::DECIMAL(21, 2))::DECIMAL(31, 2) AS total_monetary_value
FROM customers JOIN order_lines USING (customer_id)
GROUP BY ALL
