-- needs: pincode_lookup, b2c_order_facts
WITH pm AS (SELECT DISTINCT provider_key, CAST(date_trunc('month', order_date) AS DATE) AS month_start FROM b2c_order_facts WHERE provider_key IS NOT NULL),
firsts AS (SELECT provider_key, min(month_start) AS first_month FROM pm GROUP BY provider_key)
SELECT pm.month_start, count(*) AS active_providers,
       count(*) FILTER (WHERE f.first_month = pm.month_start) AS new_providers,
       count(*) - count(*) FILTER (WHERE f.first_month = pm.month_start) AS returning_providers
FROM pm JOIN firsts f USING (provider_key)
GROUP BY pm.month_start
