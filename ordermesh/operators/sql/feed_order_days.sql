-- Order day of every raw row of the four order feeds (NULL when it has none).
SELECT 'b2c' AS feed, CAST(CASE WHEN regexp_full_match(substr(created_at, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE) AS order_date FROM b2c_order_lines
UNION ALL
SELECT 'b2b', CAST(CASE WHEN regexp_full_match(substr(created_at, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE) FROM b2b_order_lines
UNION ALL
SELECT 'voucher', created_date FROM voucher_order_lines
UNION ALL
SELECT 'logistics', CAST(order_created_at AS DATE) FROM shipment_updates
