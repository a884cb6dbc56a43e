-- needs: pincode_lookup, b2c_order_facts, b2b_order_facts, voucher_order_facts, logistics_facts, fact_pincodes
WITH dup AS (
    SELECT pincode, count(*) AS sheet_rows,
           (SELECT count(*) FROM (SELECT DISTINCT district_name, state_name, state_code FROM pincode_areas q WHERE q.pincode = p.pincode)) AS distinct_entries
    FROM pincode_areas p
    GROUP BY pincode
    HAVING count(*) >= 2
)
SELECT f.feed, f.order_date, f.role, f.pincode, d.sheet_rows, d.distinct_entries, count(*) AS fact_rows
FROM fact_pincodes f JOIN dup d ON d.pincode = f.pincode
GROUP BY ALL
