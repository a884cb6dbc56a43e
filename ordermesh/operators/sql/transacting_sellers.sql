-- needs: pincode_lookup, b2c_order_facts
SELECT DISTINCT trim(provider_key) AS provider_key, order_date, consolidated_categories AS category, sub_category,
       seller_state_code, seller_state, seller_district
FROM b2c_order_facts
