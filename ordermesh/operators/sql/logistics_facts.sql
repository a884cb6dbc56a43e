-- needs: pincode_lookup
-- Cleaned shipments EXCEPT the cancelled, unassigned point-to-point ones (EXCEPT also removes repeats).
WITH cleaned AS (
    SELECT CAST(order_created_at AS DATE) AS order_date, bap_id, bpp_id, provider_id, order_id, transaction_id, item_id,
           fulfillment_status, domain,
           CASE WHEN regexp_full_match(substr(f_agent_assigned_at_date, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]')
                THEN try_strptime(substr(f_agent_assigned_at_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS f_agent_assigned_at_date,
           CASE WHEN upper(latest_order_status) = 'COMPLETED' THEN 'Delivered'
                WHEN upper(latest_order_status) = 'CANCELLED' THEN 'Cancelled'
                ELSE 'In Process' END AS latest_order_status,
           network_retail_order_id,
           CASE WHEN bpp_id = 'lsp.fleetcab.example' THEN 'P2P' ELSE shipment_type END AS shipment_type,
           CASE WHEN regexp_full_match(pick_up_pincode, '[0-9]+') THEN coalesce(nullif(ltrim(pick_up_pincode, '0'), ''), '0') ELSE '-1' END AS pick_up_pincode,
           CASE WHEN regexp_full_match(delivery_pincode, '[0-9]+') THEN coalesce(nullif(ltrim(delivery_pincode, '0'), ''), '0') ELSE '-1' END AS delivery_pincode,
           coalesce(nullif(network_retail_order_category, ''), 'Undefined') AS network_retail_order_category,
           on_confirm_sync_response, on_confirm_error_code, on_confirm_error_message
    FROM shipment_updates
    WHERE bap_id IS NOT NULL AND bpp_id IS NOT NULL AND order_created_at IS NOT NULL
      AND CAST(order_created_at AS DATE) >= DATE '2023-11-01'
      AND lower(bpp_id) NOT LIKE '%test%' AND lower(bpp_id) NOT LIKE '%preprod%'
      AND lower(bap_id) NOT LIKE '%test%' AND lower(bap_id) NOT LIKE '%demoproject%'
      AND (on_confirm_error_code IS NULL OR on_confirm_error_code NOT IN ('65001', '66001'))
      AND (on_confirm_sync_response IS NULL OR on_confirm_sync_response NOT IN ('NACK'))
),
kept AS (
    SELECT * FROM cleaned
    EXCEPT
    SELECT * FROM cleaned
    WHERE shipment_type = 'P2P' AND latest_order_status = 'Cancelled'
      AND f_agent_assigned_at_date IS NULL AND order_date >= DATE '2024-05-01'
)
SELECT k.*,
       d.district_name AS delivery_district, d.state_name AS delivery_state, d.state_code AS delivery_state_code,
       s.district_name AS seller_district, s.state_name AS seller_state, s.state_code AS seller_state_code
FROM kept k
LEFT JOIN pincode_lookup d ON d.pincode = k.delivery_pincode
LEFT JOIN pincode_lookup s ON s.pincode = k.pick_up_pincode
