WITH RECURSIVE lines AS (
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
    JOIN (SELECT unnest([DATE '2024-05-31', DATE '2024-06-30']) AS snapshot_date)
        ON order_date <= snapshot_date
    GROUP BY snapshot_date, customer_id
),
segments AS (
    SELECT unnest(['VIP', 'Loyal', 'Churned', 'At Risk', 'New / Low Engagement']) AS name
),
may AS (FROM snapshots WHERE snapshot_date = DATE '2024-05-31'),
june AS (FROM snapshots WHERE snapshot_date = DATE '2024-06-30'),
rates AS (
    SELECT
        name AS source,
        coalesce(june.customer_segment, name) AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY source) AS rate
    FROM segments LEFT JOIN may ON may.customer_segment = name LEFT JOIN june USING (customer_id)
    GROUP BY source, target
),
projection (months_ahead, customer_segment, expected_customers) AS (
    SELECT 0, name, count(customer_id)::DOUBLE
    FROM segments LEFT JOIN june ON customer_segment = name
    GROUP BY name
    UNION ALL
    SELECT
        months_ahead + 1,
        name,
        coalesce(sum(expected_customers * rate) FILTER (target = name), 0)
    FROM projection JOIN rates ON source = customer_segment, segments
    WHERE months_ahead < 12
    GROUP BY months_ahead, name
)
SELECT * FROM projection
