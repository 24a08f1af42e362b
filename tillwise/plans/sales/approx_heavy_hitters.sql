WITH mentions (entity, entity_id) AS (
    SELECT 'customer', customer_id FROM order_lines
    UNION ALL SELECT 'product', product_id FROM order_lines
)
SELECT *, count(*) AS approx_lines, (SELECT count(*) FROM order_lines) AS total_lines
FROM mentions
GROUP BY entity, entity_id
HAVING 200 * count(*) >= (SELECT count(*) FROM order_lines)
