-- needs: pincode_lookup, b2c_order_facts, b2b_order_facts, voucher_order_facts, logistics_facts, district_orders, b2b_district_orders, voucher_district_orders, logistics_district_orders
-- Monthly orders per lane for the four feeds, tagged by domain.
SELECT 'Retail' AS domain_name, 'B2C' AS sub_domain, CAST(month(order_date) AS INTEGER) AS order_month, CAST(year(order_date) AS INTEGER) AS order_year,
       delivery_district, delivery_state, delivery_state_code, seller_district, seller_state, seller_state_code,
       CAST(sum(total_orders_delivered) AS BIGINT) AS total_orders_delivered,
       CAST(sum(intrastate_orders) AS BIGINT) AS intrastate_orders,
       CAST(sum(intradistrict_orders) AS BIGINT) AS intradistrict_orders
FROM district_orders GROUP BY ALL
UNION ALL
SELECT 'Logistics', 'Logistics_Detail', CAST(month(order_date) AS INTEGER), CAST(year(order_date) AS INTEGER),
       delivery_district, delivery_state, delivery_state_code, seller_district, seller_state, seller_state_code,
       CAST(sum(total_orders_delivered) AS BIGINT), CAST(sum(intrastate_orders) AS BIGINT), CAST(sum(intradistrict_orders) AS BIGINT)
FROM logistics_district_orders GROUP BY ALL
UNION ALL
SELECT 'Retail', 'B2B', CAST(month(order_date) AS INTEGER), CAST(year(order_date) AS INTEGER),
       delivery_district, delivery_state, delivery_state_code, 'Missing', 'Missing', 'Missing',
       CAST(sum(total_orders_delivered) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
FROM b2b_district_orders GROUP BY ALL
UNION ALL
SELECT 'Retail', 'Voucher', CAST(month(order_date) AS INTEGER), CAST(year(order_date) AS INTEGER),
       delivery_district, delivery_state, delivery_state_code, 'Missing', 'Missing', 'Missing',
       CAST(sum(total_orders_delivered) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
FROM voucher_district_orders GROUP BY ALL
