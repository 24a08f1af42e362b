SELECT *, count(*) OVER namesakes - 1 AS dropped_rows
FROM products
WINDOW namesakes AS (PARTITION BY category, product_name)
QUALIFY product_id = min(product_id) OVER namesakes
