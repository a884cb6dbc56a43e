-- Monthly delivery-pincode quality per seller app over the kept retail lines.
WITH kept AS (
    SELECT seller_np, delivery_pincode,
           CAST(CASE WHEN regexp_full_match(substr(created_at, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE) AS order_date
    FROM b2c_order_lines
    WHERE seller_np IS NOT NULL AND seller_np NOT IN ('gw-staging.sellerhub.example/api/np')
),
classified AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, seller_np,
           coalesce(upper(delivery_pincode) LIKE '%XXX%' OR delivery_pincode LIKE '%*%', false) AS masked,
           regexp_replace(delivery_pincode, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS stripped
    FROM kept WHERE order_date >= DATE '2023-11-01'
)
SELECT month_start, seller_np, count(*) AS lines,
       count(*) FILTER (WHERE masked) AS masked,
       count(*) FILTER (WHERE NOT masked AND (stripped IS NULL OR stripped = '')) AS missing,
       count(*) FILTER (WHERE NOT masked AND NOT (stripped IS NULL OR stripped = '') AND stripped NOT IN (SELECT pincode FROM pincode_areas)) AS unknown,
       count(*) FILTER (WHERE NOT masked AND NOT (stripped IS NULL OR stripped = '') AND stripped IN (SELECT pincode FROM pincode_areas)) AS resolved
FROM classified
GROUP BY month_start, seller_np
