-- needs: pincode_lookup, b2c_order_facts, b2b_order_facts, voucher_order_facts, logistics_facts
SELECT 'b2c' AS feed, order_date, 'delivery' AS role, delivery_pincode AS pincode FROM b2c_order_facts
UNION ALL SELECT 'b2c', order_date, 'seller', seller_pincode FROM b2c_order_facts
UNION ALL SELECT 'b2b', order_date, 'delivery', delivery_pincode FROM b2b_order_facts
UNION ALL SELECT 'voucher', order_date, 'delivery', delivery_pincode FROM voucher_order_facts
UNION ALL SELECT 'logistics', order_date, 'delivery', delivery_pincode FROM logistics_facts
UNION ALL SELECT 'logistics', order_date, 'seller', pick_up_pincode FROM logistics_facts
