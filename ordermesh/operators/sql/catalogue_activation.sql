-- needs: pincode_lookup, b2c_order_facts
WITH listed AS (SELECT DISTINCT CAST(date_trunc('month', listing_date) AS DATE) AS month_start, sub_category, lower(trim(seller_app)) || '-' || lower(trim(provider_id)) AS k
                FROM catalogue_listings WHERE listing_date >= DATE '2023-11-01' AND seller_app <> 'gw-staging.sellerhub.example/api/np' AND provider_id IS NOT NULL),
sold AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sub_category, provider_key AS k FROM b2c_order_facts WHERE provider_key IS NOT NULL),
both_ AS (SELECT month_start, sub_category, k FROM listed INTERSECT SELECT month_start, sub_category, k FROM sold),
tagged AS (SELECT *, 1 AS l, 0 AS s, 0 AS b FROM listed UNION ALL SELECT *, 0, 1, 0 FROM sold UNION ALL SELECT *, 0, 0, 1 FROM both_)
SELECT month_start, sub_category, CAST(sum(l) AS BIGINT) AS listing_sellers, CAST(sum(s) AS BIGINT) AS selling_sellers, CAST(sum(b) AS BIGINT) AS active_listing_sellers
FROM tagged GROUP BY month_start, sub_category
