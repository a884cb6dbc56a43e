-- needs: pincode_lookup, b2c_order_facts, district_orders
WITH w AS (
    SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, delivery_district, max(delivery_state) AS delivery_state, delivery_state_code,
           seller_district, max(seller_state) AS seller_state, seller_state_code,
           CAST(sum(total_orders_delivered) AS BIGINT) AS total_orders_delivered, CAST(sum(pincode_count) AS BIGINT) AS pincode_count,
           sum(total_items) AS total_items,
           CAST(sum(intrastate_orders) AS BIGINT) AS intrastate_orders, CAST(sum(interstate_orders) AS BIGINT) AS interstate_orders,
           CAST(sum(intradistrict_orders) AS BIGINT) AS intradistrict_orders, CAST(sum(interdistrict_orders) AS BIGINT) AS interdistrict_orders
    FROM district_orders
    GROUP BY 1, delivery_district, delivery_state_code, seller_district, seller_state_code
)
SELECT *,
       CASE WHEN total_orders_delivered > 0 THEN CAST((20000 * intrastate_orders + total_orders_delivered) // (2 * total_orders_delivered) AS DOUBLE) / 100.0 ELSE 0.0 END AS intrastate_orders_percentage,
       CASE WHEN total_orders_delivered > 0 THEN CAST((20000 * intradistrict_orders + total_orders_delivered) // (2 * total_orders_delivered) AS DOUBLE) / 100.0 ELSE 0.0 END AS intradistrict_orders_percentage
FROM w
