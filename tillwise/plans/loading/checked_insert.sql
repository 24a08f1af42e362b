WITH signups AS (
    SELECT DISTINCT
        signup_id AS source_id,
        lower(strip_accents(email)) AS address,
        CASE
            WHEN first_name || last_name || email || country || signup_date IS NULL THEN 'missing'
            WHEN greatest(length(first_name), length(last_name), length(country)) > 50
                OR length(email) > 100 THEN 'too_long'
            WHEN address IN (SELECT lower(strip_accents(email)) FROM customers)
                THEN 'duplicate_email'
        END AS fault
    FROM customer_signups
),
updates AS (
    SELECT DISTINCT
        update_id AS source_id,
        product_id,
        CASE
            WHEN product_name || category || unit_price IS NULL THEN 'missing'
            WHEN length(product_name) > 100 OR length(category) > 50 THEN 'too_long'
            WHEN product_id IN (SELECT product_id FROM products) THEN 'duplicate_key'
        END AS fault
    FROM product_updates
),
judged AS (
    SELECT
        'customers' AS table_name,
        source_id,
        NULL::BIGINT AS given_key,
        (SELECT max(customer_id) FROM customers) AS highest_stored,
        source_id > min(source_id) OVER (PARTITION BY address, fault) AS is_repeat,
        coalesce(fault, if(is_repeat, 'duplicate_email', 'inserted')) AS status
    FROM signups
    UNION ALL
    SELECT
        'products',
        source_id,
        product_id,
        (SELECT max(product_id) FROM products),
        product_id IS NOT NULL
            AND source_id > min(source_id) OVER (PARTITION BY product_id, fault) AS is_repeat,
        coalesce(fault, if(is_repeat, 'duplicate_key', 'inserted'))
    FROM updates
),
parents AS (
    SELECT
        table_name,
        source_id,
        status,
        CASE WHEN status = 'inserted' THEN coalesce(
            given_key,
            coalesce(greatest(highest_stored, max(given_key) OVER alike), 0)
                + row_number() OVER (PARTITION BY table_name, status, given_key ORDER BY source_id)
        ) END AS row_key
    FROM judged
    WINDOW alike AS (PARTITION BY table_name, status)
),
known AS (
    SELECT table_name, row_key FROM parents WHERE status = 'inserted'
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'products', product_id FROM products
),
lines AS (
    SELECT DISTINCT
        order_item_id,
        CASE
            WHEN '' || order_id || customer_id || product_id || quantity || unit_price_at_order
                || order_date IS NULL THEN 'missing'
            WHEN order_item_id IN (SELECT order_item_id FROM order_lines) THEN 'duplicate_key'
            WHEN customer_id NOT IN (SELECT row_key FROM known WHERE table_name = 'customers')
                THEN 'unknown_customer'
            WHEN product_id NOT IN (SELECT row_key FROM known WHERE table_name = 'products')
                THEN 'unknown_product'
            ELSE 'inserted'
        END AS status
    FROM order_line_feed
)
FROM parents
UNION ALL
SELECT 'orders', order_item_id, status, if(status = 'inserted', order_item_id, NULL) FROM lines
