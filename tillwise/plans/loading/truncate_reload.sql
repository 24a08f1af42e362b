WITH source (table_name, id, amount, is_bad) AS (
    SELECT
        'customers',
        customer_id,
        0,
        greatest(length(first_name), length(last_name), length(country)) > 50
            OR length(email) > 100
            OR count(*) OVER (PARTITION BY lower(strip_accents(email))) > 1
    FROM customers
    UNION ALL
    SELECT 'products', product_id, unit_price, length(product_name) > 100 OR length(category) > 50
    FROM products
    UNION ALL
    SELECT
        'orders',
        order_item_id,
        quantity * unit_price_at_order::DECIMAL(21, 2),
        customer_id NOT IN (SELECT customer_id FROM customers)
            OR product_id NOT IN (SELECT product_id FROM products)
    FROM order_lines
)
SELECT
    table_name,
    count(id) AS source_rows,
    count(*) FILTER (is_bad) AS bad_rows,
    count(*) FILTER (is_stored) AS stored_rows,
    min(id) FILTER (is_stored) AS min_key,
    max(id) FILTER (is_stored) AS max_key,
    coalesce(sum(amount) FILTER (is_stored), 0)::DECIMAL(31, 2) AS stored_amount
FROM (SELECT unnest(['customers', 'products', 'orders']) AS table_name)
LEFT JOIN (SELECT *, NOT bool_or(is_bad) OVER () AS is_stored FROM source) USING (table_name)
GROUP BY table_name
