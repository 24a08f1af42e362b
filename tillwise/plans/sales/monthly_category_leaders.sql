WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
sales AS (
    SELECT
        strftime(order_date, '%Y-%m') AS order_month,
        category,
        product_id,
        product_name,
        sum(quantity)::BIGINT AS units_sold,
        sum(amount)::DECIMAL(31, 2) AS total_revenue
    FROM lines JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT
    order_month,
    category,
    row_number() OVER (
        PARTITION BY order_month, category ORDER BY total_revenue DESC, product_id
    )::INT AS revenue_rank,
    * EXCLUDE (order_month, category)
FROM sales
QUALIFY revenue_rank <= 3
