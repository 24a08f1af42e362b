WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
buyers AS (
    SELECT
        customer_id,
        first_name || ' ' || last_name AS customer_name,
        (DATE '2024-06-30' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS order_frequency,
        sum(amount)::DECIMAL(31, 2) AS total_monetary_value,
        CASE
            WHEN order_frequency >= 5 AND total_monetary_value >= 300 THEN 'VIP'
            WHEN order_frequency >= 3 AND recency_days <= 60 THEN 'Loyal'
            WHEN recency_days > 120 THEN 'Churned'
            WHEN recency_days > 60 THEN 'At Risk'
            ELSE 'New / Low Engagement'
        END AS customer_segment
    FROM customers JOIN lines USING (customer_id)
    GROUP BY customer_id, customer_name
),
segments AS (
    SELECT
        customer_segment,
        count(*) AS size,
        (sum(total_monetary_value) * 100)::HUGEINT AS cents,
        (SELECT count(*) FROM customers) AS base
    FROM buyers
    GROUP BY customer_segment
)
SELECT
    customer_segment,
    size AS customer_count,
    ((20000 * size + base) // (2 * base) * 0.01)::DECIMAL(18, 2) AS customer_pct,
    (sign(cents) * ((2 * abs(cents) + size) // (2 * size)) * 0.01)::DECIMAL(31, 2) AS avg_spend
FROM segments
ORDER BY customer_count DESC, customer_segment
