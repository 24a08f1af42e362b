WITH declared (table_name, place, column_name, kind, max_length) AS (
    VALUES
        ('customers', 1, 'customer_id', 'id', NULL),
        ('customers', 2, 'first_name', 'text', 50),
        ('customers', 3, 'last_name', 'text', 50),
        ('customers', 4, 'email', 'text', 100),
        ('customers', 5, 'country', 'text', 50),
        ('customers', 6, 'signup_date', 'date', NULL),
        ('products', 1, 'product_id', 'id', NULL),
        ('products', 2, 'product_name', 'text', 100),
        ('products', 3, 'category', 'text', 50),
        ('products', 4, 'unit_price', 'price', NULL),
        ('orders', 1, 'order_item_id', 'id', NULL),
        ('orders', 2, 'order_id', 'id', NULL),
        ('orders', 3, 'customer_id', 'id', NULL),
        ('orders', 4, 'product_id', 'id', NULL),
        ('orders', 5, 'quantity', 'count', NULL),
        ('orders', 6, 'unit_price_at_order', 'price', NULL),
        ('orders', 7, 'order_date', 'date', NULL)
),
layouts AS (
    SELECT table_name, list(column_name ORDER BY place) AS names FROM declared GROUP BY ALL
),
records AS (
    SELECT
        *,
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS pieces,
        array_to_string(pieces, ',') = record_text AND len(pieces) = len(names) AS well_formed,
        [if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece) FOR piece IN pieces] AS fields
    FROM csv_records JOIN layouts ON file_name = table_name || '.csv'
    WHERE record_text NOT IN ('', array_to_string(names, ','))
),
cells AS (
    SELECT
        *,
        fields[place] AS raw,
        CASE kind
            WHEN 'text' THEN length(raw) <= max_length
            WHEN 'id' THEN raw SIMILAR TO '-?[0-9]+' AND try_cast(raw AS BIGINT) IS NOT NULL
            WHEN 'count' THEN raw SIMILAR TO '-?[0-9]+' AND try_cast(raw AS INT) IS NOT NULL
            WHEN 'price' THEN raw SIMILAR TO '-?[0-9]{1,8}(\.[0-9]{1,2})?'
            ELSE coalesce(length(raw) = 10 AND try_cast(raw AS DATE)::VARCHAR = raw, false)
        END AS fits
    FROM records JOIN declared USING (table_name)
    WHERE well_formed
),
checked AS (
    SELECT
        record_no,
        table_name,
        fields,
        try_cast(fields[1] AS BIGINT) AS id,
        CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN list_contains(fields, '') THEN 'missing'
            WHEN record_no IN (SELECT record_no FROM cells WHERE NOT fits) THEN 'bad_value'
        END AS own_fault
    FROM records
),
keyed AS (
    SELECT
        *,
        min(record_no) OVER (PARTITION BY table_name, id, own_fault) AS first_with_id,
        coalesce(own_fault, if(record_no > first_with_id, 'duplicate_key', NULL)) AS fault
    FROM checked
),
customer_records AS (
    SELECT
        *,
        min(record_no) OVER (PARTITION BY lower(strip_accents(fields[4])), fault) AS first_to_use,
        coalesce(fault, if(record_no > first_to_use, 'duplicate_email', 'loaded')) AS status
    FROM keyed
    WHERE table_name = 'customers'
),
order_records AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN try_cast(fields[3] AS BIGINT) NOT IN (
                SELECT id FROM customer_records WHERE status = 'loaded'
            ) THEN 'unknown_customer'
            WHEN try_cast(fields[4] AS BIGINT) NOT IN (
                SELECT id FROM keyed WHERE table_name = 'products' AND fault IS NULL
            ) THEN 'unknown_product'
            ELSE 'loaded'
        END AS status
    FROM keyed
    WHERE table_name = 'orders'
),
loaded AS (
    SELECT table_name, id, fields, account
    FROM customer_records LEFT JOIN (
        SELECT lower(strip_accents(email)) AS address, min(customer_id) AS account
        FROM customers
        GROUP BY ALL
    ) ON address = lower(strip_accents(fields[4]))
    WHERE status = 'loaded'
    UNION ALL
    SELECT table_name, id, fields, NULL FROM keyed WHERE table_name = 'products' AND fault IS NULL
    UNION ALL
    SELECT table_name, id, fields, NULL FROM order_records WHERE status = 'loaded'
),
highest (table_name, stored_key) AS (
    SELECT 'customers', coalesce(max(customer_id), 0) FROM customers
    UNION ALL SELECT 'products', coalesce(max(product_id), 0) FROM products
    UNION ALL SELECT 'orders', coalesce(max(order_item_id), 0) FROM order_lines
),
mapped AS (
    SELECT
        table_name,
        id AS old_key,
        if(account IS NULL, 'added', 'matched') AS outcome,
        coalesce(
            account, stored_key + row_number() OVER (PARTITION BY table_name, account ORDER BY id)
        ) AS new_key,
        if(table_name = 'orders', fields, NULL) AS line
    FROM loaded JOIN highest USING (table_name)
)
SELECT
    own.* EXCLUDE (line),
    CASE WHEN own.line IS NOT NULL THEN
        (SELECT coalesce(max(order_id), 1000) FROM order_lines)
            + dense_rank() OVER (PARTITION BY own.table_name ORDER BY own.line[2]::BIGINT)
    END AS order_id,
    buyer.new_key AS customer_id,
    article.new_key AS product_id,
    own.line[5]::INT * own.line[6]::DECIMAL(21, 2) AS line_amount
FROM mapped AS own
LEFT JOIN mapped AS buyer
    ON buyer.table_name = 'customers' AND buyer.old_key = own.line[3]::BIGINT
LEFT JOIN mapped AS article
    ON article.table_name = 'products' AND article.old_key = own.line[4]::BIGINT
