WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT order_id, product_id FROM order_lines)
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.size AS orders_a,
    b.size AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.size * b.size) AS lift
FROM held AS a JOIN held AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING count(*) >= 3
