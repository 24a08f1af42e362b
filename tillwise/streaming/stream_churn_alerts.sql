SELECT
    customer_id,
    order_date AS last_order_date,
    order_date + 121 AS alert_date,
    lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_on
FROM (SELECT DISTINCT customer_id, order_date FROM order_lines)
WHERE order_date <= DATE '2024-06-30'
QUALIFY coalesce(returned_on, DATE '2024-06-30') - order_date > 120
