-- needs: pincode_lookup, b2c_order_facts
-- Share of providers within 80% of the latest month's distinct orders, with a RANGE running sum over providers.
WITH latest AS (SELECT max(order_date) AS anchor FROM b2c_order_facts),
month_rows AS (
    SELECT f.* FROM b2c_order_facts f, latest
    WHERE year(f.order_date) = year(latest.anchor) AND month(f.order_date) = month(latest.anchor)
),
total AS (SELECT count(DISTINCT network_order_id) AS total, min(order_date) AS first_day, max(order_date) AS last_day FROM month_rows),
per_provider AS (
    SELECT provider_key, count(DISTINCT network_order_id) AS n FROM month_rows GROUP BY provider_key
),
running AS (
    SELECT provider_key, n, sum(n) OVER (ORDER BY n DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM per_provider
)
SELECT strftime(t.first_day, '%b %d, %Y') || ' - ' || strftime(t.last_day, '%b %d, %Y') AS current_period,
       100.0 * CAST((SELECT count(*) FROM running WHERE cum <= 0.8 * t.total) AS DOUBLE)
             / (SELECT count(DISTINCT provider_key) FROM month_rows) AS percentage_of_providers_meeting_80p
FROM total t
WHERE t.first_day IS NOT NULL
