WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
buyers AS (
    SELECT
        customer_id,
        first_name || ' ' || last_name AS customer_name,
        (DATE '2024-06-30' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS order_frequency,
        sum(amount)::DECIMAL(31, 2) AS total_monetary_value
    FROM customers JOIN lines USING (customer_id)
    GROUP BY customer_id, customer_name
),
sales AS (FROM lines JOIN products USING (product_id)),
silent AS (FROM buyers WHERE recency_days > 120),
favorites AS (
    SELECT customer_id, category
    FROM sales SEMI JOIN silent USING (customer_id)
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, category) = 1
),
offers AS (
    SELECT customer_id, arg_min(product_id, (-earned, product_id)) AS offer_product_id
    FROM favorites
    JOIN (SELECT category, product_id, sum(amount) AS earned FROM sales GROUP BY ALL)
        USING (category)
    ANTI JOIN lines USING (customer_id, product_id)
    GROUP BY customer_id
)
SELECT
    customer_id,
    recency_days,
    order_frequency >= 5 AND total_monetary_value >= 300 AS is_vip,
    category AS favorite_category,
    offer_product_id
FROM silent LEFT JOIN favorites USING (customer_id) LEFT JOIN offers USING (customer_id)
