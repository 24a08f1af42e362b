WITH usable AS (
    FROM (FROM product_updates WHERE COLUMNS(*) IS NOT NULL)
    WHERE length(product_name) <= 100 AND length(category) <= 50
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC) = 1
),
starts AS (
    FROM (FROM usable UNION ALL BY NAME FROM products)
    QUALIFY (product_name, category, unit_price) IS DISTINCT FROM
        lag((product_name, category, unit_price))
            OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    product_id,
    row_number() OVER own AS version_no,
    product_name,
    category,
    unit_price,
    update_id,
    changed_at AS valid_from,
    lead(changed_at) OVER own AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW own AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
