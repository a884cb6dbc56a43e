-- needs: monthly_providers, logistics_monthly_providers
WITH r AS (SELECT 'Retail' AS domain_name, * FROM monthly_providers UNION ALL BY NAME SELECT 'Logistics' AS domain_name, * FROM logistics_monthly_providers),
m AS (SELECT *, make_date(order_year, order_month, 1) AS month_start FROM r),
levels AS (
  SELECT domain_name, month_start, 'country' AS level, NULL AS seller_state_code, NULL AS seller_district, count(DISTINCT provider_key) AS n FROM m GROUP BY 1, 2
  UNION ALL SELECT domain_name, month_start, 'state', seller_state_code, NULL, count(DISTINCT provider_key) FROM m GROUP BY domain_name, month_start, seller_state_code
  UNION ALL SELECT domain_name, month_start, 'district', seller_state_code, seller_district, count(DISTINCT provider_key) FROM m GROUP BY domain_name, month_start, seller_state_code, seller_district)
SELECT domain_name, month_start, level, seller_state_code, seller_district, CASE WHEN n >= 3 THEN n END AS active_sellers, n < 3 AS withheld
FROM levels
