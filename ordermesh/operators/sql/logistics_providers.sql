-- needs: pincode_lookup, logistics_facts
SELECT DISTINCT trim(concat(provider_id, '_', bpp_id)) AS provider_key, order_date,
       seller_state_code, seller_state, seller_district
FROM logistics_facts
WHERE order_date IS NOT NULL
