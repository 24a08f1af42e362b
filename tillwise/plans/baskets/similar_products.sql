WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT customer_id, product_id FROM order_lines)
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS shared_buyers,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM held AS a JOIN held AS b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
WHERE a.size >= 5 AND b.size >= 5
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING similarity >= 0.25
