-- needs: pincode_lookup, seller_catalogue, monthly_providers
SELECT 'seller_catalogue' AS table_name, count(*) AS rows FROM seller_catalogue
UNION ALL SELECT 'monthly_providers', count(*) FROM monthly_providers
