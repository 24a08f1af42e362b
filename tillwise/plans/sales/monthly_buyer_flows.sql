WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
months AS (
    SELECT
        customer_id,
        strftime(order_date, '%Y-%m') AS order_month,
        min(order_date) AS first_day,
        sum(amount) AS spend
    FROM lines
    GROUP BY ALL
)
SELECT
    order_month,
    CASE
        WHEN order_date IS NULL THEN 'new'
        WHEN first_day - order_date > 120 THEN 'won_back'
        ELSE 'retained'
    END AS buyer_type,
    count(*) AS buyers,
    sum(spend)::DECIMAL(31, 2) AS total_revenue
FROM months
ASOF LEFT JOIN lines ON months.customer_id = lines.customer_id AND first_day > order_date
GROUP BY ALL
