-- needs: pincode_lookup, b2c_order_facts
-- Daily retail orders per category label, sub-category and lane, over fact rows.
WITH agg AS (
    SELECT order_date, consolidated_categories AS category, sub_category,
           delivery_district, max(delivery_state) AS delivery_state, delivery_state_code,
           seller_district, max(seller_state) AS seller_state, seller_state_code,
           count(DISTINCT network_order_id) AS total_orders_delivered,
           count(DISTINCT delivery_pincode) AS pincode_count,
           sum(total_items) AS total_items,
           count(*) FILTER (WHERE delivery_state = seller_state) AS intrastate_orders,
           count(*) FILTER (WHERE delivery_state <> seller_state) AS interstate_orders,
           count(*) FILTER (WHERE delivery_district = seller_district) AS intradistrict_orders,
           count(*) FILTER (WHERE delivery_district <> seller_district) AS interdistrict_orders
    FROM b2c_order_facts
    GROUP BY order_date, consolidated_categories, sub_category, delivery_district, delivery_state_code,
             seller_district, seller_state_code
)
SELECT *,
       CASE WHEN total_orders_delivered > 0
            THEN CAST((20000 * intrastate_orders + total_orders_delivered) // (2 * total_orders_delivered) AS DOUBLE) / 100.0
            ELSE 0.0 END AS intrastate_orders_percentage,
       CASE WHEN total_orders_delivered > 0
            THEN CAST((20000 * intradistrict_orders + total_orders_delivered) // (2 * total_orders_delivered) AS DOUBLE) / 100.0
            ELSE 0.0 END AS intradistrict_orders_percentage
FROM agg
