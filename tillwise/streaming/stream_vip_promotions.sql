WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
standings AS (
    SELECT
        customer_id,
        order_date AS promoted_on,
        count(DISTINCT order_id) OVER so_far AS order_frequency,
        (sum(amount) OVER so_far)::DECIMAL(31, 2) AS total_monetary_value
    FROM lines
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT *
FROM standings
WHERE order_frequency >= 5 AND total_monetary_value >= 300
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY promoted_on) = 1
