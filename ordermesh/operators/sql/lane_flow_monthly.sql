-- needs: pincode_lookup, b2c_order_facts, district_orders
WITH cells AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
           seller_state_code, delivery_state_code, CAST(sum(total_orders_delivered) AS BIGINT) AS orders
    FROM district_orders GROUP BY ALL
),
totals AS (SELECT order_year, order_month, sum(orders) AS t FROM cells GROUP BY ALL)
SELECT c.*, CASE WHEN t.t > 0 THEN CAST((20000 * c.orders + t.t) // (2 * t.t) AS DOUBLE) / 100.0 ELSE 0.0 END AS month_share
FROM cells c JOIN totals t USING (order_year, order_month)
