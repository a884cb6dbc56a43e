-- needs: pincode_lookup, b2c_order_facts, b2b_order_facts, voucher_order_facts, logistics_facts, district_orders, b2b_district_orders, voucher_district_orders, logistics_district_orders
WITH days AS (
    SELECT order_date FROM district_orders UNION SELECT order_date FROM b2b_district_orders
    UNION SELECT order_date FROM voucher_district_orders UNION SELECT order_date FROM logistics_district_orders
)
SELECT d.order_date,
       CAST(coalesce((SELECT sum(total_orders_delivered) FROM district_orders x WHERE x.order_date = d.order_date), 0) AS BIGINT) AS retail_orders,
       CAST(coalesce((SELECT sum(total_orders_delivered) FROM b2b_district_orders x WHERE x.order_date = d.order_date), 0) AS BIGINT) AS b2b_orders,
       CAST(coalesce((SELECT sum(total_orders_delivered) FROM voucher_district_orders x WHERE x.order_date = d.order_date), 0) AS BIGINT) AS voucher_orders,
       CAST(coalesce((SELECT sum(total_orders_delivered) FROM logistics_district_orders x WHERE x.order_date = d.order_date), 0) AS BIGINT) AS shipments
FROM days d
