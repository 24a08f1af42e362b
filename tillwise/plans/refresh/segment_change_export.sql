WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount
    FROM (
        SELECT *, false AS is_new FROM order_lines
        UNION
        SELECT * EXCLUDE (sent_at), true
        FROM order_line_feed ANTI JOIN order_lines USING (order_item_id)
        WHERE COLUMNS(*) IS NOT NULL
    )
),
june AS (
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
    FROM customers JOIN (FROM lines WHERE NOT is_new) USING (customer_id)
    GROUP BY customer_id, customer_name
),
august AS (
    SELECT
        customer_id,
        first_name || ' ' || last_name AS customer_name,
        (DATE '2024-08-31' - max(order_date))::INT AS recency_days,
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
    customer_id,
    june.customer_segment AS old_segment,
    august.customer_segment AS new_segment,
    august.recency_days,
    august.order_frequency,
    august.total_monetary_value
FROM august LEFT JOIN june USING (customer_id)
WHERE old_segment IS DISTINCT FROM new_segment
