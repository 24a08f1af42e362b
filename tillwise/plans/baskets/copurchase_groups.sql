WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT order_id, product_id FROM order_lines)
),
links AS (
    SELECT a.product_id AS source, b.product_id AS target
    FROM held AS a JOIN held AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.size, b.size
    HAVING count(*) >= 2 AND 20 * count(*) >= greatest(a.size, b.size)
),
reach (product_id, reached) AS (
    SELECT product_id, product_id FROM held
    UNION
    SELECT product_id, target FROM reach JOIN links ON source = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY product_id
