WITH lines AS (
    SELECT *, quantity * unit_price_at_order::DECIMAL(21, 2) AS amount FROM order_lines
)
SELECT
    order_id,
    arg_min(customer_id, order_item_id) AS customer_id,
    min(order_date) AS order_date,
    count(*) AS line_count,
    count(DISTINCT product_id) AS product_count,
    sum(quantity)::BIGINT AS units,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_units,
    sum(amount)::DECIMAL(31, 2) AS order_value,
    count(DISTINCT (customer_id, order_date)) = 1 AS is_consistent
FROM lines
GROUP BY order_id
