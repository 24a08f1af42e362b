SELECT
    'order_line_feed' AS table_name,
    column_name,
    (SELECT count(*) FROM order_line_feed) AS row_count,
    null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM order_line_feed)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT
    'customer_signups' AS table_name,
    column_name,
    (SELECT count(*) FROM customer_signups) AS row_count,
    null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM customer_signups)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT
    'product_updates' AS table_name,
    column_name,
    (SELECT count(*) FROM product_updates) AS row_count,
    null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM product_updates)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
