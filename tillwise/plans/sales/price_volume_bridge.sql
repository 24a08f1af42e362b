WITH sums AS (
    SELECT
        category,
        product_id,
        date_trunc('month', order_date)::DATE AS month,
        sum(greatest(quantity, 0)) AS units,
        sum(greatest(quantity, 0) * (unit_price_at_order * 100)::HUGEINT) AS sold,
        sum(least(quantity, 0) * (unit_price_at_order * 100)::HUGEINT) AS returned
    FROM order_lines JOIN products USING (product_id)
    GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH))
        AS month
    FROM sums
),
compared AS (
    SELECT
        listed.category,
        months.month,
        coalesce(this.units, 0) AS u1,
        coalesce(prior.units, 0) AS u0,
        coalesce(this.sold, 0) AS r1,
        coalesce(prior.sold, 0) AS r0,
        coalesce(this.returned, 0) AS back1,
        coalesce(prior.returned, 0) AS back0,
        u0 > 0 AND u1 > 0 AS in_both,
        sign((u1 - u0) * r0) * ((2 * abs((u1 - u0) * r0) + u0) // nullif(2 * u0, 0)) AS volume
    FROM (SELECT DISTINCT category, product_id FROM sums) AS listed
    JOIN months ON true
    LEFT JOIN sums AS this ON this.product_id = listed.product_id AND this.month = months.month
    LEFT JOIN sums AS prior
        ON prior.product_id = listed.product_id AND prior.month = months.month - INTERVAL 1 MONTH
)
SELECT
    category,
    strftime(month, '%Y-%m') AS order_month,
    sum(r0 + back0) * 0.01 AS previous_revenue,
    sum(if(in_both, volume, 0)) * 0.01 AS volume_effect,
    sum(if(in_both, r1 - r0 - volume, 0)) * 0.01 AS price_effect,
    sum(if(u0 = 0, r1, 0)) * 0.01 AS started_effect,
    sum(if(u1 = 0, -r0, 0)) * 0.01 AS stopped_effect,
    sum(back1 - back0) * 0.01 AS returns_effect,
    sum(r1 + back1) * 0.01 AS total_revenue
FROM compared
GROUP BY ALL
