WITH gaps AS (
    SELECT
        *,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM order_lines WHERE quantity > 0)
)
SELECT
    customer_id,
    count(*) AS purchase_days,
    avg(gap) AS mean_gap,
    median(gap)::DOUBLE AS median_gap,
    max(gap)::INT AS max_gap,
    (DATE '2024-06-30' - max(order_date))::INT AS days_silent,
    days_silent > 2 * median_gap AS is_overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) >= 2
