-- needs: pincode_lookup, b2c_order_facts
SELECT * FROM b2c_order_facts
WHERE order_date BETWEEN (SELECT max(order_date) - 27 FROM b2c_order_facts) AND (SELECT max(order_date) FROM b2c_order_facts)
