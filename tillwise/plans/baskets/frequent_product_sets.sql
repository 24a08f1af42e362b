WITH RECURSIVE held AS (SELECT DISTINCT order_id, product_id FROM order_lines),
subsets (order_id, ids) AS (
    SELECT order_id, [product_id] FROM held
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM subsets JOIN held USING (order_id)
    WHERE product_id > ids[-1] AND len(ids) < 4
),
counted AS (
    SELECT ids, count(*) AS set_orders, (SELECT count(DISTINCT order_id) FROM held) AS all_orders
    FROM subsets
    GROUP BY ids
)
SELECT
    array_to_string(ids, ',') AS product_ids,
    len(ids)::INT AS set_size,
    set_orders,
    set_orders / all_orders AS support
FROM counted
WHERE len(ids) >= 2 AND set_orders >= 5 AND 50000 * set_orders >= all_orders
