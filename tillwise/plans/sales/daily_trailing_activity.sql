WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM lines
)
SELECT
    day AS activity_date,
    coalesce(sum(amount) FILTER (order_date = day), 0)::DECIMAL(31, 2) AS day_revenue,
    count(DISTINCT customer_id) FILTER (order_date = day) AS day_buyers,
    coalesce(sum(amount), 0)::DECIMAL(31, 2) AS trailing_revenue,
    count(DISTINCT customer_id) AS active_buyers
FROM calendar LEFT JOIN lines ON order_date BETWEEN day - 60 AND day
GROUP BY day
