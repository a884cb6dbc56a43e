-- needs: pincode_lookup
-- Gift-voucher facts: one row per order day and order.
WITH per_order AS (
    SELECT created_date AS order_date, network_order_id,
           CAST(coalesce(sum(CASE WHEN regexp_full_match(regexp_replace(qty, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g'),
                                                         '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                  THEN TRY_CAST(regexp_replace(qty, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS DECIMAL(38, 0)) END), 0) AS DOUBLE) AS total_items,
           max(CASE WHEN trim(domain) = 'NET:FIS10' THEN 'Retail_Voucher' ELSE 'Others' END) AS domain,
           max(lower(trim(seller_np)) || '-' || lower(trim(provider_id))) AS provider_key,
           max(coalesce(nullif(trim(order_status), ''), 'In-progress')) AS order_status,
           regexp_replace(max(CASE WHEN NOT (upper(delivery_pincode) LIKE '%XXX%' OR delivery_pincode LIKE '%*%') THEN delivery_pincode END),
                          '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS delivery_pincode
    FROM voucher_order_lines
    WHERE created_date >= DATE '2023-11-01'
      AND seller_np IS NOT NULL AND seller_np NOT IN ('gw-staging.sellerhub.example/api/np')
    GROUP BY created_date, network_order_id
)
SELECT p.order_date, p.network_order_id, p.total_items, p.domain, p.provider_key, p.order_status, p.delivery_pincode,
       d.district_name AS delivery_district, d.state_name AS delivery_state, d.state_code AS delivery_state_code
FROM per_order p
LEFT JOIN pincode_lookup d ON d.pincode = p.delivery_pincode
