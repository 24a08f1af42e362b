WITH winners AS (
    FROM (FROM product_updates WHERE COLUMNS(*) IS NOT NULL)
    WHERE length(product_name) <= 100 AND length(category) <= 50
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT
    product_id,
    coalesce(winners.product_name, products.product_name) AS product_name,
    coalesce(winners.category, products.category) AS category,
    coalesce(winners.unit_price, products.unit_price) AS unit_price,
    update_id,
    CASE
        WHEN products.product_id IS NULL THEN 'inserted'
        WHEN winners.product_name <> products.product_name
            OR winners.category <> products.category
            OR winners.unit_price <> products.unit_price THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM products FULL JOIN winners USING (product_id)
