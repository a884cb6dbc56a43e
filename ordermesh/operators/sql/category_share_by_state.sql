-- needs: pincode_lookup, b2c_order_facts, category_orders
WITH cells AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
           delivery_state_code, category, CAST(sum(total_orders_delivered) AS BIGINT) AS orders
    FROM category_orders GROUP BY ALL
),
totals AS (SELECT order_year, order_month, delivery_state_code, sum(orders) AS t FROM cells GROUP BY ALL)
SELECT c.*, CASE WHEN t.t > 0 THEN CAST((20000 * c.orders + t.t) // (2 * t.t) AS DOUBLE) / 100.0 ELSE 0.0 END AS state_share
FROM cells c JOIN totals t ON t.order_year = c.order_year AND t.order_month = c.order_month
                          AND t.delivery_state_code IS NOT DISTINCT FROM c.delivery_state_code
