WITH lines AS (
    SELECT
        customer_id,
        order_date,
        order_date > DATE '2024-03-01' AS is_later,
        quantity * unit_price_at_order::DECIMAL(21, 2) AS amount
    FROM order_lines
    WHERE order_date <= DATE '2024-06-30'
)
SELECT
    customer_id,
    DATE '2024-03-01' - max(order_date) FILTER (NOT is_later) AS silence,
    NOT bool_or(is_later) AS churned,
    sum(amount) FILTER (NOT is_later) AS past_spend,
    coalesce(sum(amount) FILTER (is_later), 0) AS actual_spend
FROM lines
GROUP BY customer_id
HAVING silence IS NOT NULL
ORDER BY customer_id
