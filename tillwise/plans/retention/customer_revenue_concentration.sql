WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
ranked AS (
    SELECT
        sum(amount)::DECIMAL(31, 2) AS spend,
        row_number() OVER (ORDER BY spend DESC, customer_id) - 1 AS place,
        count(*) OVER () AS size
    FROM customers JOIN lines USING (customer_id)
    GROUP BY customer_id
)
SELECT
    (1 + 10 * place // size)::INT AS decile,
    count(*) AS buyers,
    min(spend) AS min_spend,
    max(spend) AS max_spend,
    sum(spend)::DECIMAL(31, 2) AS total_spend,
    sum(total_spend) OVER (ORDER BY decile) / nullif(sum(total_spend) OVER (), 0)
        AS cumulative_share
FROM ranked
GROUP BY decile
