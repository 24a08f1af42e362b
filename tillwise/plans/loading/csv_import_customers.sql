WITH declared (table_name, place, column_name, kind, max_length) AS (
    VALUES
        ('customers', 1, 'customer_id', 'id', NULL),
        ('customers', 2, 'first_name', 'text', 50),
        ('customers', 3, 'last_name', 'text', 50),
        ('customers', 4, 'email', 'text', 100),
        ('customers', 5, 'country', 'text', 50),
        ('customers', 6, 'signup_date', 'date', NULL)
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
)
SELECT
    record_no,
    status,
    if(status = 'loaded', fields[1], NULL)::BIGINT AS customer_id,
    if(status = 'loaded', fields[2], NULL) AS first_name,
    if(status = 'loaded', fields[3], NULL) AS last_name,
    if(status = 'loaded', fields[4], NULL) AS email,
    if(status = 'loaded', fields[5], NULL) AS country,
    if(status = 'loaded', fields[6], NULL)::DATE AS signup_date
FROM customer_records
