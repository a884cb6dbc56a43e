-- needs: pincode_lookup, b2c_order_facts, b2b_order_facts, voucher_order_facts, logistics_facts
SELECT 'b2c_order_facts' AS table_name, order_date, count(*) AS rows FROM b2c_order_facts GROUP BY ALL
UNION ALL SELECT 'b2b_order_facts', order_date, count(*) FROM b2b_order_facts GROUP BY ALL
UNION ALL SELECT 'voucher_order_facts', order_date, count(*) FROM voucher_order_facts GROUP BY ALL
UNION ALL SELECT 'logistics_facts', order_date, count(*) FROM logistics_facts GROUP BY ALL
