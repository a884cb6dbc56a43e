-- needs: pincode_lookup, voucher_order_facts
-- Daily gift-voucher orders and items per delivery district.
SELECT order_date, delivery_district, delivery_state, delivery_state_code,
       count(network_order_id) AS total_orders_delivered, sum(total_items) AS total_items
FROM voucher_order_facts
GROUP BY ALL
