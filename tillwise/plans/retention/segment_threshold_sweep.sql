WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
buyers AS (
    SELECT
        customer_id,
        first_name || ' ' || last_name AS customer_name,
        (DATE '2024-06-30' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS order_frequency,
        sum(amount)::DECIMAL(31, 2) AS total_monetary_value
    FROM customers JOIN lines USING (customer_id)
    GROUP BY customer_id, customer_name
)
SELECT
    vip_spend,
    active_days,
    churn_days,
    CASE
        WHEN order_frequency >= 5 AND total_monetary_value >= vip_spend THEN 'VIP'
        WHEN order_frequency >= 3 AND recency_days <= active_days THEN 'Loyal'
        WHEN recency_days > churn_days THEN 'Churned'
        WHEN recency_days > active_days THEN 'At Risk'
        ELSE 'New / Low Engagement'
    END AS customer_segment,
    count(*) AS customer_count,
    sum(total_monetary_value)::DECIMAL(31, 2) AS total_spend
FROM
    buyers,
    unnest([150, 300, 600]) AS spends (vip_spend),
    unnest([30, 60, 90]) AS actives (active_days),
    unnest([90, 120, 180]) AS churns (churn_days)
GROUP BY ALL
