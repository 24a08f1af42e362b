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
)
SELECT
    record_no,
    column_name,
    file_name,
    CASE kind
        WHEN 'text' THEN 'too_long'
        WHEN 'price' THEN 'bad_decimal'
        WHEN 'date' THEN 'bad_date'
        ELSE 'bad_integer'
    END AS problem,
    raw AS raw_value
FROM cells
WHERE raw <> '' AND NOT fits
