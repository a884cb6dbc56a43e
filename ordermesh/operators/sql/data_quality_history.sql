-- Missing-value and masking counters per order day and seller app, stamped with today.
WITH dated AS (
    SELECT *, CAST(CASE WHEN regexp_full_match(substr(created_at, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE) AS ord_date
    FROM b2c_order_lines
)
SELECT current_date AS curr_date, ord_date, seller_np,
       count(*) FILTER (WHERE fulfillment_id IS NULL) AS null_fulfilment_id,
       count(*) FILTER (WHERE network_transaction_id IS NULL) AS null_net_tran_id,
       count(*) FILTER (WHERE qty IS NULL) AS null_qty,
       count(*) FILTER (WHERE item_fulfillment_id IS NULL) AS null_itm_fulfilment_id,
       count(*) FILTER (WHERE delivery_pincode IS NULL OR contains(delivery_pincode, 'XXX')) AS null_del_pc,
       count(*) FILTER (WHERE created_at IS NULL) AS null_created_date_time,
       count(*) FILTER (WHERE domain IS NULL) AS null_domain,
       count(*) FILTER (WHERE delivery_city IS NULL OR contains(delivery_city, 'XXX')) AS null_del_cty,
       count(*) FILTER (WHERE order_status = 'Cancelled' AND (cancellation_code IS NULL OR contains(cancellation_code, 'Item Out of Stock') OR contains(cancellation_code, 'std:011'))) AS null_cans_code,
       count(*) FILTER (WHERE order_status = 'Cancelled' AND cancelled_at IS NULL) AS null_cans_dt_time,
       count(*) FILTER (WHERE order_status IS NULL) AS null_ord_stats,
       count(*) FILTER (WHERE fulfillment_status IS NULL) AS null_fulfil_status,
       count(*) FILTER (WHERE sub_category IS NULL) AS null_itm_cat,
       count(*) FILTER (WHERE category IS NULL) AS null_cat_cons,
       count(*) FILTER (WHERE seller_pincode IS NULL OR contains(seller_pincode, 'XXXX')) AS null_sell_pincode,
       count(*) FILTER (WHERE provider_id IS NULL) AS null_prov_id,
       count(*) FILTER (WHERE item_id IS NULL) AS null_itm_id,
       count(*) FILTER (WHERE seller_np IS NULL) AS null_sell_np,
       count(*) FILTER (WHERE network_order_id IS NULL) AS null_net_ord_id,
       count(*) FILTER (WHERE seller_city IS NULL) AS null_sell_cty,
       count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'Cancelled') AS total_canceled_orders
FROM dated
WHERE ord_date IS NOT NULL
GROUP BY ord_date, seller_np
