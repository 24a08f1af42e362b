WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
calendar AS (
    SELECT unnest(
        generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)
    ) AS first_day
    FROM lines
),
months AS (
    SELECT
        strftime(first_day, '%Y-%m') AS order_month,
        count(DISTINCT order_id) AS total_orders,
        coalesce(sum(amount), 0)::DECIMAL(31, 2) AS total_revenue,
        lag(total_revenue) OVER (ORDER BY order_month) AS previous
    FROM calendar LEFT JOIN lines ON date_trunc('month', order_date) = first_day
    GROUP BY order_month
)
SELECT
    order_month,
    total_orders,
    total_revenue,
    total_revenue / nullif(total_orders, 0) AS avg_order_value,
    (total_revenue - previous)::DECIMAL(31, 2) AS revenue_change,
    CASE WHEN previous > 0 THEN revenue_change / previous END AS growth,
    sum(total_revenue) OVER (ORDER BY order_month)::DECIMAL(31, 2) AS cumulative_revenue
FROM months
