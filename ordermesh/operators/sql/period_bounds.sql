-- needs: pincode_lookup, b2c_order_facts, district_orders
-- MTD and WTD bounds anchored on the latest day of the district mart.
WITH a AS (SELECT max(order_date) AS anchor FROM district_orders),
b AS (
    SELECT anchor,
           CAST(date_trunc('month', anchor) AS DATE) AS current_mtd_start,
           CAST(date_trunc('week', anchor) AS DATE) AS current_wtd_start
    FROM a WHERE anchor IS NOT NULL
)
SELECT anchor, current_mtd_start, anchor AS current_mtd_end,
       CAST(current_mtd_start - INTERVAL 1 MONTH AS DATE) AS prev_mtd_start,
       CAST(current_mtd_start - INTERVAL 1 MONTH AS DATE) + CAST(anchor - current_mtd_start AS INTEGER) AS prev_mtd_end,
       current_wtd_start, anchor AS current_wtd_end,
       current_wtd_start - 7 AS prev_wtd_start,
       current_wtd_start - 7 + CAST(anchor - current_wtd_start AS INTEGER) AS prev_wtd_end
FROM b
