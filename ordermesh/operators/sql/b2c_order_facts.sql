-- needs: pincode_lookup
-- Retail facts in the plain multi-scan form: one pass for the per-order values,
-- a self-join for the category list, two lookups for the geography.
WITH lines AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(substr(created_at, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]')
                     THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE) AS order_date,
           regexp_replace(qty, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS qty_text
    FROM b2c_order_lines
),
kept AS (
    SELECT * FROM lines
    WHERE order_date >= DATE '2023-11-01'
      AND seller_np IS NOT NULL
      AND seller_np NOT IN ('gw-staging.sellerhub.example/api/np')
),
per_order AS (
    SELECT order_date, network_order_id, sub_category,
           max(seller_np) AS seller_np,
           CAST(coalesce(sum(CASE WHEN regexp_full_match(qty_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                  THEN TRY_CAST(qty_text AS DECIMAL(38, 0)) END), 0) AS DOUBLE) AS total_items,
           max(CASE WHEN trim(domain) = 'nic2004:52110' THEN 'Retail' ELSE 'Others' END) AS domain,
           max(lower(trim(seller_np)) || '-' || lower(trim(provider_id))) AS provider_key,
           max(coalesce(nullif(trim(order_status), ''), 'In-progress')) AS order_status,
           max(CASE WHEN NOT (upper(seller_pincode) LIKE '%XXX%' OR seller_pincode LIKE '%*%') THEN seller_pincode END) AS seller_pin,
           max(CASE WHEN NOT (upper(delivery_pincode) LIKE '%XXX%' OR delivery_pincode LIKE '%*%') THEN delivery_pincode END) AS delivery_pin
    FROM kept
    GROUP BY order_date, network_order_id, sub_category
),
category_sets AS (
    SELECT order_date, network_order_id, sub_category,
           array_to_string(list_sort(list_distinct(list(coalesce(category, 'Missing')))), ',') AS label,
           count(DISTINCT category) AS n_categories
    FROM kept
    WHERE network_order_id IS NOT NULL AND sub_category IS NOT NULL
    GROUP BY order_date, network_order_id, sub_category
),
labelled AS (
    SELECT p.*,
           CASE WHEN c.label IS NULL THEN 'Missing'
                WHEN c.n_categories > 1 THEN 'Multi Category'
                ELSE c.label END AS consolidated_categories,
           CAST(CASE WHEN c.n_categories > 1 THEN 1 ELSE 0 END AS INTEGER) AS multi_category_flag,
           regexp_replace(p.delivery_pin, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS delivery_pincode,
           regexp_replace(p.seller_pin, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS seller_pincode
    FROM per_order p
    LEFT JOIN category_sets c
      ON c.order_date = p.order_date AND c.network_order_id = p.network_order_id AND c.sub_category = p.sub_category
)
SELECT l.order_date, l.network_order_id, l.sub_category, l.seller_np, l.total_items, l.domain,
       l.provider_key, l.order_status, l.seller_pincode, l.delivery_pincode,
       l.consolidated_categories, l.multi_category_flag,
       d.district_name AS delivery_district, d.state_name AS delivery_state, d.state_code AS delivery_state_code,
       s.district_name AS seller_district, s.state_name AS seller_state, s.state_code AS seller_state_code
FROM labelled l
LEFT JOIN pincode_lookup d ON d.pincode = l.delivery_pincode
LEFT JOIN pincode_lookup s ON s.pincode = l.seller_pincode
