-- needs: pincode_lookup, b2b_order_facts
-- Daily business-to-business orders and items per delivery district.
SELECT order_date, delivery_district, delivery_state, delivery_state_code,
       count(network_order_id) AS total_orders_delivered, sum(total_items) AS total_items
FROM b2b_order_facts
GROUP BY ALL
