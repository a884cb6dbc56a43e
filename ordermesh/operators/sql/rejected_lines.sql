-- needs: pincode_lookup, logistics_facts
-- Every dropped raw row with its first failing rule; logistics repeats are input rows minus the distinct kept rows.
WITH orders AS (
    SELECT 'b2c' AS feed, network_order_id, seller_np,
           CAST(CASE WHEN regexp_full_match(substr(created_at, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE) AS d
    FROM b2c_order_lines
    UNION ALL
    SELECT 'b2b', network_order_id, seller_np,
           CAST(CASE WHEN regexp_full_match(substr(created_at, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE)
    FROM b2b_order_lines
    UNION ALL
    SELECT 'voucher', network_order_id, seller_np, created_date FROM voucher_order_lines
),
order_rejects AS (
    SELECT feed, network_order_id AS record_id,
           CASE WHEN seller_np IS NULL THEN 'seller_app_missing'
                WHEN seller_np IN ('gw-staging.sellerhub.example/api/np') THEN 'seller_app_excluded'
                WHEN d IS NULL THEN 'bad_order_date'
                WHEN d < DATE '2023-11-01' THEN 'before_start' END AS reason
    FROM orders
),
ships AS (
    SELECT *, CAST(order_created_at AS DATE) AS d,
           CASE WHEN upper(latest_order_status) = 'CANCELLED' THEN 'Cancelled' ELSE 'x' END AS st,
           CASE WHEN bpp_id = 'lsp.fleetcab.example' THEN 'P2P' ELSE shipment_type END AS st_type,
           CASE WHEN regexp_full_match(substr(f_agent_assigned_at_date, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]')
                THEN try_strptime(substr(f_agent_assigned_at_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS assigned
    FROM shipment_updates
),
ship_rejects AS (
    SELECT 'logistics' AS feed, order_id AS record_id,
           CASE WHEN bap_id IS NULL OR bpp_id IS NULL OR order_created_at IS NULL THEN 'missing_field'
                WHEN lower(bpp_id) LIKE '%test%' OR lower(bpp_id) LIKE '%preprod%' OR lower(bap_id) LIKE '%test%' OR lower(bap_id) LIKE '%demoproject%' THEN 'test_traffic'
                WHEN d < DATE '2023-11-01' THEN 'before_start'
                WHEN on_confirm_error_code IN ('65001', '66001') OR on_confirm_sync_response IN ('NACK') THEN 'rejected_confirm'
                WHEN st_type = 'P2P' AND st = 'Cancelled' AND assigned IS NULL AND d >= DATE '2024-05-01' THEN 'p2p_cancelled_unassigned' END AS reason
    FROM ships
),
kept_ships AS (SELECT record_id AS order_id FROM ship_rejects WHERE reason IS NULL),
kept_counts AS (SELECT order_id, count(*) AS n FROM kept_ships GROUP BY order_id),
fact_counts AS (SELECT order_id, count(*) AS n FROM logistics_facts GROUP BY order_id),
repeats AS (
    SELECT 'logistics' AS feed, k.order_id AS record_id, 'repeat' AS reason
    FROM kept_counts k
    LEFT JOIN fact_counts f ON f.order_id = k.order_id,
    range(k.n - coalesce(f.n, 0))
)
SELECT * FROM order_rejects WHERE reason IS NOT NULL
UNION ALL SELECT * FROM ship_rejects WHERE reason IS NOT NULL
UNION ALL SELECT * FROM repeats
