WITH checked AS (
    SELECT DISTINCT
        signup_id,
        email,
        lower(strip_accents(email)) AS address,
        CASE
            WHEN first_name || last_name || email || country || signup_date IS NULL THEN 'missing'
            WHEN greatest(length(first_name), length(last_name), length(country)) > 50
                OR length(email) > 100 THEN 'too_long'
            WHEN address IN (SELECT lower(strip_accents(email)) FROM customers) THEN 'email_taken'
        END AS fault
    FROM customer_signups
),
screened AS (
    SELECT
        *,
        min(signup_id) OVER (PARTITION BY address, fault) AS first_to_use,
        coalesce(fault, if(signup_id > first_to_use, 'email_repeated', 'added')) AS status
    FROM checked
)
SELECT
    signup_id,
    email,
    status,
    CASE WHEN status = 'added' THEN
        (SELECT coalesce(max(customer_id), 0) FROM customers)
            + row_number() OVER (PARTITION BY status ORDER BY signup_id)
    END AS customer_id
FROM screened
