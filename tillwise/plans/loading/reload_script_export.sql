WITH tuples (section, target, id, literals) AS (
    SELECT
        1,
        'customers (customer_id, first_name, last_name, email, country, signup_date)',
        customer_id,
        [
            coalesce('''' || replace(replace(text, '\', '\\'), '''', '''''') || '''', 'NULL')
            FOR text IN [first_name, last_name, email, country, signup_date::VARCHAR]
        ]
    FROM customers
    UNION ALL
    SELECT
        2,
        'products (product_id, product_name, category, unit_price)',
        product_id,
        [
            coalesce('''' || replace(replace(text, '\', '\\'), '''', '''''') || '''', 'NULL')
            FOR text IN [product_name, category]
        ] || [unit_price::VARCHAR]
    FROM products
    UNION ALL
    SELECT
        3,
        'orders (order_item_id, order_id, customer_id, product_id, quantity, '
            || 'unit_price_at_order, order_date)',
        order_item_id,
        [order_id, customer_id, product_id, quantity]::VARCHAR[]
            || [unit_price_at_order::VARCHAR, '''' || order_date || '''']
    FROM order_lines
),
batched AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY section ORDER BY id) - 1) // 500 AS batch,
        e'\n    (' || id || ', ' || array_to_string(literals, ', ') || ')' AS line
    FROM tuples
),
opening (texts) AS (
    SELECT [
        'USE shop;',
        'SET FOREIGN_KEY_CHECKS = 0;',
        'TRUNCATE TABLE orders;',
        'TRUNCATE TABLE products;',
        'TRUNCATE TABLE customers;',
        'SET FOREIGN_KEY_CHECKS = 1;'
    ]
),
statements (section, batch, row_count, statement_text) AS (
    SELECT 0, unnest(range(6)), 0, unnest(texts) FROM opening
    UNION ALL
    SELECT
        section,
        batch,
        count(*)::INT,
        'INSERT INTO ' || target || ' VALUES' || string_agg(line, ',' ORDER BY id) || ';'
    FROM batched
    GROUP BY section, target, batch
)
SELECT row_number() OVER (ORDER BY section, batch) AS statement_no, row_count, statement_text
FROM statements
