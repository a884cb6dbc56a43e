-- needs: pincode_lookup, b2c_order_facts
SELECT DISTINCT order_date FROM b2c_order_facts
