-- needs: pincode_lookup
-- The seller table: one row per listing from the start date on.
SELECT coalesce(c.seller_app, '') || '__' || coalesce(c.provider_id, '') AS provider_key,
       c.listing_date AS order_date, c.category, c.sub_category,
       s.district_name AS seller_district, s.state_name AS seller_state, s.state_code AS seller_state_code
FROM catalogue_listings c
LEFT JOIN pincode_lookup s ON s.pincode = c.pin_code
WHERE c.listing_date >= DATE '2023-11-01'
