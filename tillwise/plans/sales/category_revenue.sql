WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
),
categories AS (
    SELECT
        category,
        sum(quantity)::BIGINT AS units_sold,
        sum(amount)::DECIMAL(31, 2) AS total_revenue,
        (total_revenue * 100)::HUGEINT AS cents,
        nullif(sum(cents) OVER (), 0) AS all_cents,
        (20000 * abs(cents) + abs(all_cents)) // (2 * abs(all_cents)) AS basis_points
    FROM lines JOIN products USING (product_id)
    GROUP BY category
)
SELECT
    category,
    units_sold,
    total_revenue,
    (sign(cents) * sign(all_cents) * basis_points * 0.01)::DECIMAL(18, 2) AS revenue_pct
FROM categories
ORDER BY total_revenue DESC, category
