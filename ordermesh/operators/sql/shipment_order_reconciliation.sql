-- needs: pincode_lookup, b2c_order_facts, logistics_facts
WITH days AS (SELECT order_date FROM b2c_order_facts UNION SELECT order_date FROM logistics_facts),
retail AS (
    SELECT order_date, count(DISTINCT network_order_id) AS retail_orders,
           count(DISTINCT network_order_id) FILTER (WHERE network_order_id IN (SELECT network_retail_order_id FROM logistics_facts WHERE network_retail_order_id IS NOT NULL)) AS shipped_orders
    FROM b2c_order_facts GROUP BY order_date
),
ships AS (
    SELECT order_date, count(*) AS shipments,
           count(*) FILTER (WHERE network_retail_order_id IS NULL) AS shipments_no_retail_id,
           count(*) FILTER (WHERE network_retail_order_id IS NOT NULL
                              AND network_retail_order_id NOT IN (SELECT network_order_id FROM b2c_order_facts WHERE network_order_id IS NOT NULL)) AS shipments_unknown_retail
    FROM logistics_facts GROUP BY order_date
)
SELECT d.order_date,
       CAST(coalesce(r.retail_orders, 0) AS BIGINT) AS retail_orders, CAST(coalesce(r.shipped_orders, 0) AS BIGINT) AS shipped_orders,
       CAST(coalesce(s.shipments, 0) AS BIGINT) AS shipments, CAST(coalesce(s.shipments_no_retail_id, 0) AS BIGINT) AS shipments_no_retail_id,
       CAST(coalesce(s.shipments_unknown_retail, 0) AS BIGINT) AS shipments_unknown_retail
FROM days d LEFT JOIN retail r ON r.order_date = d.order_date LEFT JOIN ships s ON s.order_date = d.order_date
