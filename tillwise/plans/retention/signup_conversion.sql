WITH people AS (
    SELECT signup_date, min(order_date) - signup_date AS wait, count(DISTINCT order_id) AS placed
    FROM customers LEFT JOIN order_lines USING (customer_id)
    GROUP BY customer_id, signup_date
)
SELECT
    strftime(signup_date, '%Y-%m') AS signup_month,
    count(*) AS signups,
    count(*) FILTER (placed > 0) AS buyers,
    count(*) FILTER (placed = 0) AS never_bought,
    count(*) FILTER (placed > 1) AS repeat_buyers,
    count(*) FILTER (wait < 0) AS bought_before_signup,
    median(wait)::DOUBLE AS median_wait
FROM people
GROUP BY signup_month
