-- needs: data_quality_history
-- The counters of the latest order day the retail feed holds.
SELECT * FROM data_quality_history
WHERE ord_date = (SELECT max(CAST(CASE WHEN regexp_full_match(substr(created_at, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE)) FROM b2c_order_lines)
