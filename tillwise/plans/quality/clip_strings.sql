SELECT DISTINCT
    signup_id,
    left(first_name, 50) AS first_name,
    left(last_name, 50) AS last_name,
    left(email, 100) AS email,
    left(country, 50) AS country,
    signup_date,
    if(length(first_name) > 50, 1, 0) + if(length(last_name) > 50, 1, 0)
        + if(length(email) > 100, 1, 0) + if(length(country) > 50, 1, 0) AS clipped_columns
FROM customer_signups
