-- needs: pincode_lookup
-- Business-to-business facts: one row per order day and order.
WITH lines AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(substr(created_at, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]')
                     THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE) AS order_date,
           regexp_replace(qty, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS qty_text
    FROM b2b_order_lines
),
per_order AS (
    SELECT order_date, network_order_id,
           max(seller_np) AS seller_np,
           CAST(coalesce(sum(CASE WHEN regexp_full_match(qty_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                  THEN TRY_CAST(qty_text AS DECIMAL(38, 0)) END), 0) AS DOUBLE) AS total_items,
           max(CASE WHEN trim(domain) = 'NET:RET10' THEN 'B2B' ELSE 'Others' END) AS domain,
           max(lower(trim(seller_np)) || '-' || lower(trim(provider_id))) AS provider_key,
           max(coalesce(nullif(trim(order_status), ''), 'In-progress')) AS order_status,
           regexp_replace(max(CASE WHEN NOT (upper(delivery_pincode) LIKE '%XXX%' OR delivery_pincode LIKE '%*%') THEN delivery_pincode END),
                          '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS delivery_pincode
    FROM lines
    WHERE order_date >= DATE '2023-11-01'
      AND seller_np IS NOT NULL AND seller_np NOT IN ('gw-staging.sellerhub.example/api/np')
    GROUP BY order_date, network_order_id
)
SELECT p.order_date, p.network_order_id, p.seller_np, p.total_items, p.domain, p.provider_key, p.order_status,
       p.delivery_pincode,
       d.district_name AS delivery_district, d.state_name AS delivery_state, d.state_code AS delivery_state_code
FROM per_order p
LEFT JOIN pincode_lookup d ON d.pincode = p.delivery_pincode
