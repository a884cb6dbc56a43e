-- needs: pincode_lookup, b2c_order_facts
-- Daily retail orders per district lane.
WITH per_order AS (
    SELECT order_date, delivery_district, delivery_state, delivery_state_code,
           seller_district, seller_state, seller_state_code, network_order_id,
           count(DISTINCT delivery_pincode) AS pincodes, sum(total_items) AS items
    FROM b2c_order_facts
    GROUP BY ALL
),
per_lane AS (
    SELECT order_date, delivery_district, max(delivery_state) AS delivery_state, delivery_state_code,
           seller_district, max(seller_state) AS seller_state, seller_state_code,
           count(network_order_id) AS total_orders_delivered,
           CAST(sum(pincodes) AS BIGINT) AS pincode_count,
           sum(items) AS total_items,
           count(*) FILTER (WHERE delivery_state = seller_state) AS intrastate_orders,
           count(*) FILTER (WHERE delivery_state <> seller_state) AS interstate_orders,
           count(*) FILTER (WHERE delivery_district = seller_district) AS intradistrict_orders,
           count(*) FILTER (WHERE delivery_district <> seller_district) AS interdistrict_orders
    FROM per_order
    GROUP BY order_date, delivery_district, delivery_state_code, seller_district, seller_state_code
)
SELECT *,
       CASE WHEN total_orders_delivered > 0
            THEN CAST((20000 * intrastate_orders + total_orders_delivered) // (2 * total_orders_delivered) AS DOUBLE) / 100.0
            ELSE 0.0 END AS intrastate_orders_percentage,
       CASE WHEN total_orders_delivered > 0
            THEN CAST((20000 * intradistrict_orders + total_orders_delivered) // (2 * total_orders_delivered) AS DOUBLE) / 100.0
            ELSE 0.0 END AS intradistrict_orders_percentage
FROM per_lane
