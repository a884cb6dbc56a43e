-- needs: pincode_lookup, b2b_order_facts
SELECT DISTINCT order_date FROM b2b_order_facts
