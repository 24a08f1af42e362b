WITH last_sales AS (
    SELECT product_id, max(order_date) AS last_sale_date
    FROM order_lines
    WHERE quantity > 0
    GROUP BY product_id
)
SELECT *, (DATE '2024-06-30' - last_sale_date)::INT AS idle_days
FROM products LEFT JOIN last_sales USING (product_id)
WHERE idle_days IS NULL OR idle_days > 120
