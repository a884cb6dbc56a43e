-- needs: data_quality_history
WITH long AS (UNPIVOT (SELECT * EXCLUDE (curr_date) FROM data_quality_history) ON
  null_fulfilment_id, null_net_tran_id, null_qty, null_itm_fulfilment_id, null_del_pc, null_created_date_time, null_domain, null_del_cty, null_cans_code, null_cans_dt_time, null_ord_stats, null_fulfil_status, null_itm_cat, null_cat_cons, null_sell_pincode, null_prov_id, null_itm_id, null_sell_np, null_net_ord_id, null_sell_cty
  INTO NAME counter VALUE missing),
c AS (SELECT ord_date, seller_np, counter, missing, CASE WHEN counter IN ('null_cans_code', 'null_cans_dt_time') THEN total_canceled_orders ELSE total_orders END AS checked FROM long)
SELECT c.ord_date, c.seller_np, c.counter, c.missing, c.checked, 100.0::DOUBLE * c.missing / nullif(c.checked, 0) AS share,
       100.0::DOUBLE * sum(p.missing) / nullif(sum(p.checked), 0) AS prior_share
FROM c LEFT JOIN c p ON p.seller_np IS NOT DISTINCT FROM c.seller_np AND p.counter = c.counter AND p.ord_date BETWEEN c.ord_date - 28 AND c.ord_date - 1
GROUP BY c.ord_date, c.seller_np, c.counter, c.missing, c.checked
