WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
snapshots AS (
    SELECT
        snapshot_date,
        customer_id,
        snapshot_date - max(order_date) AS recency_days,
        count(DISTINCT order_id) AS order_frequency,
        sum(amount) AS total_monetary_value,
        CASE
            WHEN order_frequency >= 5 AND total_monetary_value >= 300 THEN 'VIP'
            WHEN order_frequency >= 3 AND recency_days <= 60 THEN 'Loyal'
            WHEN recency_days > 120 THEN 'Churned'
            WHEN recency_days > 60 THEN 'At Risk'
            ELSE 'New / Low Engagement'
        END AS customer_segment
    FROM lines
    SEMI JOIN customers USING (customer_id)
    JOIN (
        SELECT last_day(DATE '2023-07-01' + to_months(range::INT)) AS snapshot_date FROM range(12)
    ) ON order_date <= snapshot_date
    GROUP BY snapshot_date, customer_id
)
SELECT
    snapshot_date,
    customer_segment,
    count(*) AS customer_count,
    sum(total_monetary_value)::DECIMAL(31, 2) AS total_spend
FROM snapshots
GROUP BY ALL
