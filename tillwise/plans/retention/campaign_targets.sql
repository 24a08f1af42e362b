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
)
SELECT
    *,
    CASE
        WHEN customer_segment = 'VIP' THEN 'loyalty_perks'
        WHEN customer_segment = 'Churned' THEN 'win_back'
        WHEN customer_segment IN ('Loyal', 'At Risk') THEN 'upsell'
        ELSE 'onboarding'
    END AS action
FROM buyers
ORDER BY total_monetary_value DESC, customer_id
