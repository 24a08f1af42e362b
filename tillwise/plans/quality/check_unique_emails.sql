WITH pooled (email, is_stored) AS (
    SELECT email, true FROM customers
    UNION ALL SELECT email, false FROM (SELECT DISTINCT * FROM customer_signups)
)
SELECT
    min(email) AS email,
    count(*) FILTER (is_stored) AS customer_rows,
    count(*) FILTER (NOT is_stored) AS signup_rows,
    count(DISTINCT email) AS spellings
FROM pooled
WHERE email IS NOT NULL
GROUP BY lower(strip_accents(email))
HAVING count(*) > 1
