-- Pincodes with exactly one distinct row in the sheet, and that row.
SELECT pincode,
       max(district_name) AS district_name,
       max(state_name) AS state_name,
       max(state_code) AS state_code
FROM (SELECT DISTINCT pincode, district_name, state_name, state_code FROM pincode_areas)
GROUP BY pincode
HAVING count(*) = 1
