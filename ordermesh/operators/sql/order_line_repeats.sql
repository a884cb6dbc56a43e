-- Rows, distinct whole rows and repeats per raw feed and order day.
WITH per_feed AS (
SELECT 'b2c' AS feed, order_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT CAST(CASE WHEN regexp_full_match(substr(created_at, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE) AS order_date, r, count(*) AS n FROM (SELECT *, b2c_order_lines AS r FROM b2c_order_lines) GROUP BY 1, 2)
GROUP BY order_date
UNION ALL
SELECT 'b2b' AS feed, order_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT CAST(CASE WHEN regexp_full_match(substr(created_at, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE) AS order_date, r, count(*) AS n FROM (SELECT *, b2b_order_lines AS r FROM b2b_order_lines) GROUP BY 1, 2)
GROUP BY order_date
UNION ALL
SELECT 'voucher' AS feed, order_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT created_date AS order_date, r, count(*) AS n FROM (SELECT *, voucher_order_lines AS r FROM voucher_order_lines) GROUP BY 1, 2)
GROUP BY order_date
UNION ALL
SELECT 'logistics' AS feed, order_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT CAST(order_created_at AS DATE) AS order_date, r, count(*) AS n FROM (SELECT *, shipment_updates AS r FROM shipment_updates) GROUP BY 1, 2)
GROUP BY order_date
UNION ALL
SELECT 'catalogue' AS feed, order_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT listing_date AS order_date, r, count(*) AS n FROM (SELECT *, catalogue_listings AS r FROM catalogue_listings) GROUP BY 1, 2)
GROUP BY order_date
)
SELECT feed, order_date, rows, distinct_rows, rows - distinct_rows AS repeats FROM per_feed
