WITH sales AS (
    SELECT category, order_date, sum(quantity * unit_price_at_order::DECIMAL(21, 2)) AS amount
    FROM order_lines JOIN products USING (product_id)
    GROUP BY category, order_date
),
forecasts AS (
    SELECT
        category,
        DATE '2024-06-01' + unnest(range(30))::INT AS order_date,
        coalesce(sum(amount) FILTER (sales.order_date > DATE '2024-05-03'), 0) / 28 AS mean
    FROM sales
    WHERE sales.order_date <= DATE '2024-05-31'
    GROUP BY category
)
SELECT
    category,
    order_date AS forecast_date,
    mean AS forecast_revenue,
    coalesce(amount, 0) AS actual_revenue
FROM forecasts LEFT JOIN sales USING (category, order_date)
