-- needs: pincode_lookup, logistics_facts, logistics_providers
SELECT DISTINCT provider_key, seller_district, seller_state, seller_state_code,
       CAST(month(order_date) AS INTEGER) AS order_month, CAST(year(order_date) AS INTEGER) AS order_year
FROM logistics_providers
