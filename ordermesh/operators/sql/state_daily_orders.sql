-- needs: pincode_lookup, b2c_order_facts, district_orders
SELECT order_date, delivery_state_code, max(delivery_state) AS delivery_state, seller_state_code, max(seller_state) AS seller_state,
       CAST(sum(total_orders_delivered) AS BIGINT) AS total_orders_delivered, sum(total_items) AS total_items,
       CAST(sum(intrastate_orders) AS BIGINT) AS intrastate_orders, CAST(sum(interstate_orders) AS BIGINT) AS interstate_orders
FROM district_orders
GROUP BY order_date, delivery_state_code, seller_state_code
