-- needs: pincode_lookup, b2c_order_facts, b2b_order_facts, voucher_order_facts, logistics_facts, fact_pincodes
SELECT feed, role, pincode, count(*) AS fact_rows, min(order_date) AS first_day, max(order_date) AS last_day
FROM fact_pincodes
WHERE pincode IS NOT NULL AND pincode NOT IN (SELECT pincode FROM pincode_areas)
GROUP BY feed, role, pincode
