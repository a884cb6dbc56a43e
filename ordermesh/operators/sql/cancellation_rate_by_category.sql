-- needs: pincode_lookup, b2c_order_facts
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       consolidated_categories AS category, count(*) AS fact_rows,
       count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_rows,
       CAST((20000 * count(*) FILTER (WHERE order_status = 'Cancelled') + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS cancelled_share
FROM b2c_order_facts GROUP BY ALL
