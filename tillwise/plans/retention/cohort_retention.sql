WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
members AS (
    SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM lines GROUP BY ALL
),
member_months AS (
    SELECT
        *,
        unnest(range(1 + date_diff('month', cohort, (SELECT max(order_date) FROM lines))))::INT
            AS month_offset
    FROM members
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    month_offset,
    count(DISTINCT member_months.customer_id) AS cohort_size,
    count(DISTINCT lines.customer_id) AS active_customers,
    coalesce(sum(amount), 0)::DECIMAL(31, 2) AS revenue,
    active_customers / cohort_size AS retention,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size
        AS value_per_customer
FROM member_months
LEFT JOIN lines
    ON lines.customer_id = member_months.customer_id
    AND date_trunc('month', order_date) = cohort + to_months(month_offset)
GROUP BY cohort_month, month_offset
