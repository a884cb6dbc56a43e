-- needs: pincode_lookup, logistics_facts
-- Daily shipments per pick-up-to-delivery lane.
WITH keyed AS (
    SELECT *, concat(order_id, transaction_id, bap_id, bpp_id, strftime(order_date, '%Y-%m-%d')) AS shipment
    FROM logistics_facts
),
per_shipment AS (
    SELECT order_date, delivery_district, delivery_state, delivery_state_code,
           seller_district, seller_state, seller_state_code, shipment,
           count(DISTINCT delivery_pincode) AS pincodes
    FROM keyed
    GROUP BY ALL
),
per_lane AS (
    SELECT order_date, delivery_district, max(delivery_state) AS delivery_state, delivery_state_code,
           seller_district, max(seller_state) AS seller_state, seller_state_code,
           count(DISTINCT shipment) AS total_orders_delivered,
           CAST(sum(pincodes) AS BIGINT) AS pincode_count,
           count(*) FILTER (WHERE delivery_state = seller_state) AS intrastate_orders,
           count(*) FILTER (WHERE delivery_state <> seller_state) AS interstate_orders,
           count(*) FILTER (WHERE delivery_district = seller_district) AS intradistrict_orders
    FROM per_shipment
    GROUP BY order_date, delivery_district, delivery_state_code, seller_district, seller_state_code
)
SELECT *,
       CAST((20000 * intrastate_orders + greatest(total_orders_delivered, 1)) // (2 * greatest(total_orders_delivered, 1)) AS DOUBLE) / 100.0
           AS intrastate_orders_percentage,
       CAST((20000 * intradistrict_orders + greatest(total_orders_delivered, 1)) // (2 * greatest(total_orders_delivered, 1)) AS DOUBLE) / 100.0
           AS intradistrict_orders_percentage
FROM per_lane
