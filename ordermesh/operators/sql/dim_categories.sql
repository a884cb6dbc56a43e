-- needs: pincode_lookup, b2c_order_facts
SELECT DISTINCT consolidated_categories AS category, sub_category FROM b2c_order_facts
