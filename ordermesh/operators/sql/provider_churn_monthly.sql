-- needs: pincode_lookup, b2c_order_facts
-- Active providers per month, with those also active the month before and those active only the month before.
WITH pm AS (
    SELECT DISTINCT provider_key, CAST(date_trunc('month', order_date) AS DATE) AS month_start
    FROM b2c_order_facts WHERE provider_key IS NOT NULL
),
months AS (SELECT DISTINCT month_start FROM pm)
SELECT m.month_start,
       (SELECT count(*) FROM pm a WHERE a.month_start = m.month_start) AS active_providers,
       (SELECT count(*) FROM pm a JOIN pm b ON a.provider_key = b.provider_key
         WHERE a.month_start = m.month_start AND b.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)) AS retained_providers,
       (SELECT count(*) FROM pm b WHERE b.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
         AND NOT EXISTS (SELECT 1 FROM pm a WHERE a.provider_key = b.provider_key AND a.month_start = m.month_start)) AS churned_providers
FROM months m
