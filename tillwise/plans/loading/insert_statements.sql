WITH tuples AS (
    SELECT
        signup_id,
        (row_number() OVER (ORDER BY signup_id) + 499) // 500 AS batch_no,
        [signup_id::VARCHAR] || [
            coalesce('''' || replace(replace(text, '\', '\\'), '''', '''''') || '''', 'NULL')
            FOR text IN [first_name, last_name, email, country, signup_date::VARCHAR]
        ] AS literals
    FROM (SELECT DISTINCT * FROM customer_signups)
)
SELECT
    batch_no,
    count(*)::INT AS row_count,
    'INSERT INTO customer_signups (signup_id, first_name, last_name, email, country, signup_date)'
        || ' VALUES'
        || string_agg(e'\n    (' || array_to_string(literals, ', ') || ')', ',' ORDER BY signup_id)
        || ';' AS statement_text
FROM tuples
GROUP BY batch_no
