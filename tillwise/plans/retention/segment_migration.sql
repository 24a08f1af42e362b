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
    JOIN (SELECT unnest([DATE '2024-03-31', DATE '2024-06-30']) AS snapshot_date)
        ON order_date <= snapshot_date
    GROUP BY snapshot_date, customer_id
)
SELECT
    coalesce(earlier.customer_segment, 'None') AS from_segment,
    later.customer_segment AS to_segment,
    count(*) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS from_share,
    sum(later.total_monetary_value - coalesce(earlier.total_monetary_value, 0))::DECIMAL(31, 2)
        AS added_spend
FROM (FROM snapshots WHERE snapshot_date = DATE '2024-06-30') AS later
LEFT JOIN (FROM snapshots WHERE snapshot_date = DATE '2024-03-31') AS earlier USING (customer_id)
GROUP BY from_segment, to_segment
