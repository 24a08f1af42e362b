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
statements AS (
    SELECT
        *,
        'INSERT INTO ' || table_name || ' (' || array_to_string(names, ', ') || ') VALUES' AS head,
        statement_text[length(head) + 1:] AS body,
        regexp_extract_all(body, '''(?:[^'']|'''')*''|[^\s,''();]+') AS literals,
        regexp_replace(body, '''(?:[^'']|'''')*''|[^\s,''();]+', 'v', 'g') AS outline,
        '\(v' || repeat(',v', len(names) - 1) || '\)' AS row_outline
    FROM dump_statements JOIN layouts ON table_name = split_part(statement_text, ' ', 3)
),
literals AS (
    SELECT
        statement_no,
        table_name,
        len(names) AS width,
        unnest(literals) AS literal,
        unnest(range(len(literals))) AS i
    FROM statements
    WHERE starts_with(statement_text, head)
        AND regexp_replace(outline, '\s', '', 'g')
            SIMILAR TO row_outline || '(,' || row_outline || ')*;'
),
cells AS (
    SELECT
        statement_no,
        i // width AS tuple_no,
        declared.*,
        literal LIKE '''%' AS is_quoted,
        if(is_quoted, replace(replace(literal[2:-2], '''''', ''''), '\\', '\'), literal) AS raw,
        is_quoted = (kind IN ('text', 'date')) AND CASE kind
            WHEN 'text' THEN length(raw) <= max_length
            WHEN 'id' THEN raw SIMILAR TO '-?[0-9]+' AND try_cast(raw AS BIGINT) IS NOT NULL
            WHEN 'count' THEN raw SIMILAR TO '-?[0-9]+' AND try_cast(raw AS INT) IS NOT NULL
            WHEN 'price' THEN raw SIMILAR TO '-?[0-9]{1,8}(\.[0-9]{1,2})?'
            ELSE coalesce(length(raw) = 10 AND try_cast(raw AS DATE)::VARCHAR = raw, false)
        END AS fits
    FROM literals JOIN declared ON declared.table_name = literals.table_name
        AND place = i % width + 1
),
tuples AS (
    SELECT
        table_name,
        statement_no,
        tuple_no,
        list(
            CASE
                WHEN kind = 'price' THEN try_cast(raw AS DECIMAL(10, 2))::VARCHAR
                WHEN is_quoted THEN raw
                ELSE try_cast(raw AS BIGINT)::VARCHAR
            END
            ORDER BY place
        ) AS fields
    FROM cells
    WHERE statement_no NOT IN (SELECT statement_no FROM cells WHERE NOT fits)
    GROUP BY ALL
),
firsts AS (
    FROM tuples
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_name, fields[1] ORDER BY statement_no, tuple_no
    )
),
loaded AS (
    FROM firsts
    WHERE table_name <> 'orders' OR (
        fields[3] IN (SELECT fields[1] FROM firsts WHERE table_name = 'customers')
        AND fields[4] IN (SELECT fields[1] FROM firsts WHERE table_name = 'products')
    )
),
lines AS (
    SELECT
        fields[2] AS order_id,
        fields[3] AS customer_id,
        fields[4] AS product_id,
        fields[5]::INT AS quantity,
        quantity * fields[6]::DECIMAL(21, 2) AS amount,
        fields[7]::DATE AS order_date
    FROM loaded
    WHERE table_name = 'orders'
),
reports (report, report_key, label, volume, revenue) AS (
    SELECT 'monthly', strftime(order_date, '%Y-%m'), NULL, count(DISTINCT order_id), sum(amount)
    FROM lines
    GROUP BY 2
    UNION ALL
    SELECT 'products', product_id, fields[2], sum(quantity)::BIGINT, sum(amount)
    FROM lines JOIN loaded ON table_name = 'products' AND fields[1] = product_id
    GROUP BY 2, 3
    QUALIFY row_number() OVER (ORDER BY sum(amount) DESC, product_id::BIGINT) <= 10
    UNION ALL
    SELECT
        'segments',
        customer_id,
        CASE
            WHEN count(DISTINCT order_id) >= 5 AND sum(amount) >= 300 THEN 'VIP'
            WHEN count(DISTINCT order_id) >= 3 AND DATE '2024-06-30' - max(order_date) <= 60
                THEN 'Loyal'
            WHEN DATE '2024-06-30' - max(order_date) > 120 THEN 'Churned'
            WHEN DATE '2024-06-30' - max(order_date) > 60 THEN 'At Risk'
            ELSE 'New / Low Engagement'
        END,
        count(DISTINCT order_id),
        sum(amount)
    FROM lines
    GROUP BY customer_id
)
SELECT * REPLACE (revenue::DECIMAL(31, 2) AS revenue) FROM reports
