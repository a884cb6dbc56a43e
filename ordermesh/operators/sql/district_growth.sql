-- needs: pincode_lookup, b2c_order_facts, district_orders, period_bounds
-- District growth as four period aggregates joined by full outer joins keyed on the current-MTD side.
WITH cur AS (
    SELECT delivery_state, delivery_district, sum(total_orders_delivered) AS d, sum(intrastate_orders) AS s, sum(intradistrict_orders) AS i
    FROM district_orders, period_bounds WHERE order_date BETWEEN current_mtd_start AND current_mtd_end GROUP BY 1, 2
),
prv AS (
    SELECT delivery_state, delivery_district, sum(total_orders_delivered) AS d, sum(intrastate_orders) AS s, sum(intradistrict_orders) AS i
    FROM district_orders, period_bounds WHERE order_date BETWEEN prev_mtd_start AND prev_mtd_end GROUP BY 1, 2
),
cw AS (
    SELECT delivery_state, delivery_district, sum(total_orders_delivered) AS d, sum(intrastate_orders) AS s, sum(intradistrict_orders) AS i
    FROM district_orders, period_bounds WHERE order_date BETWEEN current_wtd_start AND current_wtd_end GROUP BY 1, 2
),
pw AS (
    SELECT delivery_state, delivery_district, sum(total_orders_delivered) AS d, sum(intrastate_orders) AS s, sum(intradistrict_orders) AS i
    FROM district_orders, period_bounds WHERE order_date BETWEEN prev_wtd_start AND prev_wtd_end GROUP BY 1, 2
),
j AS (
    SELECT coalesce(cur.delivery_state, prv.delivery_state, cw.delivery_state, pw.delivery_state) AS delivery_state,
           coalesce(cur.delivery_district, prv.delivery_district, cw.delivery_district, pw.delivery_district) AS delivery_district,
           CAST(coalesce(cur.d, 0) AS BIGINT) AS current_mtd_demand, CAST(coalesce(prv.d, 0) AS BIGINT) AS prev_mtd_demand,
           CAST(coalesce(cur.s, 0) AS BIGINT) AS current_mtd_intrastate, CAST(coalesce(prv.s, 0) AS BIGINT) AS prev_mtd_intrastate,
           CAST(coalesce(cur.i, 0) AS BIGINT) AS current_mtd_intradistrict, CAST(coalesce(prv.i, 0) AS BIGINT) AS prev_mtd_intradistrict,
           CAST(coalesce(cw.d, 0) AS BIGINT) AS current_wtd_demand, CAST(coalesce(pw.d, 0) AS BIGINT) AS prev_wtd_demand,
           CAST(coalesce(cw.s, 0) AS BIGINT) AS current_wtd_intrastate, CAST(coalesce(pw.s, 0) AS BIGINT) AS prev_wtd_intrastate,
           CAST(coalesce(cw.i, 0) AS BIGINT) AS current_wtd_intradistrict, CAST(coalesce(pw.i, 0) AS BIGINT) AS prev_wtd_intradistrict
    FROM cur
    FULL OUTER JOIN prv ON cur.delivery_state = prv.delivery_state AND cur.delivery_district = prv.delivery_district
    FULL OUTER JOIN cw ON cur.delivery_state = cw.delivery_state AND cur.delivery_district = cw.delivery_district
    FULL OUTER JOIN pw ON cur.delivery_state = pw.delivery_state AND cur.delivery_district = pw.delivery_district
)
SELECT j.*,
       current_mtd_demand - prev_mtd_demand AS total_gain,
       current_mtd_intrastate - prev_mtd_intrastate AS intrastate_gain,
       current_mtd_intradistrict - prev_mtd_intradistrict AS intradistrict_gain,
       CASE WHEN prev_mtd_demand = 0 THEN 100.0 ELSE sign(current_mtd_demand - prev_mtd_demand) * ((20000 * abs(current_mtd_demand - prev_mtd_demand) + prev_mtd_demand) // (2 * prev_mtd_demand)) / 100.0 END AS total_gain_percent,
       CASE WHEN prev_mtd_intrastate = 0 THEN 100.0 ELSE sign(current_mtd_intrastate - prev_mtd_intrastate) * ((20000 * abs(current_mtd_intrastate - prev_mtd_intrastate) + prev_mtd_intrastate) // (2 * prev_mtd_intrastate)) / 100.0 END AS intrastate_gain_percent,
       CASE WHEN prev_mtd_intradistrict = 0 THEN 100.0 ELSE sign(current_mtd_intradistrict - prev_mtd_intradistrict) * ((20000 * abs(current_mtd_intradistrict - prev_mtd_intradistrict) + prev_mtd_intradistrict) // (2 * prev_mtd_intradistrict)) / 100.0 END AS intradistrict_gain_percent,
       current_wtd_demand - prev_wtd_demand AS wtd_total_gain,
       current_wtd_intrastate - prev_wtd_intrastate AS wtd_intrastate_gain,
       current_wtd_intradistrict - prev_wtd_intradistrict AS wtd_intradistrict_gain,
       CASE WHEN prev_wtd_demand = 0 THEN 100.0 ELSE sign(current_wtd_demand - prev_wtd_demand) * ((20000 * abs(current_wtd_demand - prev_wtd_demand) + prev_wtd_demand) // (2 * prev_wtd_demand)) / 100.0 END AS wtd_total_gain_percent,
       CASE WHEN prev_wtd_intrastate = 0 THEN 100.0 ELSE sign(current_wtd_intrastate - prev_wtd_intrastate) * ((20000 * abs(current_wtd_intrastate - prev_wtd_intrastate) + prev_wtd_intrastate) // (2 * prev_wtd_intrastate)) / 100.0 END AS wtd_intrastate_gain_percent,
       CASE WHEN prev_wtd_intradistrict = 0 THEN 100.0 ELSE sign(current_wtd_intradistrict - prev_wtd_intradistrict) * ((20000 * abs(current_wtd_intradistrict - prev_wtd_intradistrict) + prev_wtd_intradistrict) // (2 * prev_wtd_intradistrict)) / 100.0 END AS wtd_intradistrict_gain_percent,
       strftime(b.current_mtd_start, '%b %d, %Y') || ' to ' || strftime(b.current_mtd_end, '%b %d, %Y') AS current_period,
       strftime(b.prev_mtd_start, '%b %d, %Y') || ' to ' || strftime(b.prev_mtd_end, '%b %d, %Y') AS prev_period,
       strftime(b.current_wtd_start, '%b %d, %Y') || ' to ' || strftime(b.current_wtd_end, '%b %d, %Y') AS current_wtd_period,
       strftime(b.prev_wtd_start, '%b %d, %Y') || ' to ' || strftime(b.prev_wtd_end, '%b %d, %Y') AS prev_wtd_period
FROM j, period_bounds b
