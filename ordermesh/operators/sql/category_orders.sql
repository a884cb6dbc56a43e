-- needs: pincode_lookup, b2c_order_facts
-- Daily retail orders per category label and lane, by distinct orders and pincodes.
WITH per_order AS (
    SELECT order_date, consolidated_categories AS category, delivery_district, delivery_state, delivery_state_code,
           seller_district, seller_state, seller_state_code, network_order_id,
           max(delivery_pincode) AS pincode, sum(total_items) AS items
    FROM b2c_order_facts
    GROUP BY ALL
),
per_geo AS (
    SELECT order_date, category, delivery_district, delivery_state, delivery_state_code,
           seller_district, seller_state, seller_state_code,
           count(DISTINCT network_order_id) AS orders, count(DISTINCT pincode) AS pincodes, sum(items) AS items,
           count(*) FILTER (WHERE delivery_state = seller_state) AS intra_s,
           count(*) FILTER (WHERE delivery_state <> seller_state) AS inter_s,
           count(*) FILTER (WHERE delivery_district = seller_district) AS intra_d
    FROM per_order
    GROUP BY ALL
),
per_lane AS (
    SELECT order_date, category, delivery_district, max(delivery_state) AS delivery_state, delivery_state_code,
           seller_district, max(seller_state) AS seller_state, seller_state_code,
           CAST(sum(orders) AS BIGINT) AS total_orders_delivered,
           CAST(sum(pincodes) AS BIGINT) AS pincode_count,
           sum(items) AS total_items,
           CAST(sum(intra_s) AS BIGINT) AS intrastate_orders,
           CAST(sum(inter_s) AS BIGINT) AS interstate_orders,
           CAST(sum(intra_d) AS BIGINT) AS intradistrict_orders,
           CAST(NULL AS BIGINT) AS interdistrict_orders
    FROM per_geo
    GROUP BY order_date, category, delivery_district, delivery_state_code, seller_district, seller_state_code
)
SELECT *,
       CASE WHEN total_orders_delivered > 0
            THEN CAST((20000 * intrastate_orders + total_orders_delivered) // (2 * total_orders_delivered) AS DOUBLE) / 100.0
            END AS intrastate_orders_percentage,
       CASE WHEN total_orders_delivered > 0
            THEN CAST((20000 * intradistrict_orders + total_orders_delivered) // (2 * total_orders_delivered) AS DOUBLE) / 100.0
            END AS intradistrict_orders_percentage
FROM per_lane
