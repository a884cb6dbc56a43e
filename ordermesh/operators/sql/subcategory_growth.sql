-- needs: pincode_lookup, b2c_order_facts, subcategory_orders, district_orders, period_bounds
-- MTD growth per sub-category: the two periods aggregated separately and fully outer-joined.
WITH rows AS (
    SELECT * FROM subcategory_orders
    WHERE sub_category IS NOT NULL AND sub_category <> '' AND upper(sub_category) <> 'UNDEFINED'
),
cur AS (
    SELECT sub_category, sum(total_orders_delivered) AS n FROM rows, period_bounds
    WHERE order_date BETWEEN current_mtd_start AND current_mtd_end GROUP BY 1
),
prv AS (
    SELECT sub_category, sum(total_orders_delivered) AS n FROM rows, period_bounds
    WHERE order_date BETWEEN prev_mtd_start AND prev_mtd_end GROUP BY 1
),
j AS (
    SELECT coalesce(cur.sub_category, prv.sub_category) AS sub_category,
           CAST(coalesce(cur.n, 0) AS BIGINT) AS current_mtd_demand, CAST(coalesce(prv.n, 0) AS BIGINT) AS prev_mtd_demand
    FROM cur FULL OUTER JOIN prv ON cur.sub_category = prv.sub_category
)
SELECT sub_category, current_mtd_demand, prev_mtd_demand, current_mtd_demand - prev_mtd_demand AS gain,
       CAST(CASE WHEN prev_mtd_demand = 0 THEN 100
                 ELSE sign(current_mtd_demand - prev_mtd_demand)
                      * ((((20000 * abs(current_mtd_demand - prev_mtd_demand) + prev_mtd_demand) // (2 * prev_mtd_demand)) + 50) // 100)
            END AS INTEGER) AS gain_percent,
       strftime(b.current_mtd_start, '%b %d, %Y') || ' - ' || strftime(b.current_mtd_end, '%b %d, %Y') AS current_period,
       strftime(b.prev_mtd_start, '%b %d, %Y') || ' - ' || strftime(b.prev_mtd_end, '%b %d, %Y') AS prev_period
FROM j, period_bounds b
