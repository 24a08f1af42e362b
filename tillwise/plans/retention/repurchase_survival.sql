WITH waits AS (
    SELECT
        least(row_number() OVER own, 5) AS purchase_no,
        lead(order_date) OVER own AS ended_on,
        coalesce(ended_on, DATE '2024-06-30') - order_date AS wait_days
    FROM (
        SELECT DISTINCT customer_id, order_date
        FROM order_lines
        WHERE quantity > 0 AND order_date <= DATE '2024-06-30'
    )
    WINDOW own AS (PARTITION BY customer_id ORDER BY order_date)
),
lengths AS (
    SELECT
        purchase_no,
        wait_days,
        sum(count(*)) OVER (PARTITION BY purchase_no ORDER BY wait_days DESC) AS waiting,
        count(ended_on) AS bought_again,
        count(*) - count(ended_on) AS still_open
    FROM waits
    GROUP BY purchase_no, wait_days
)
SELECT
    *,
    product(1 - bought_again / waiting) OVER (PARTITION BY purchase_no ORDER BY wait_days)
        AS silent_share
FROM lengths
