SELECT DISTINCT state_name AS delivery_state, district_name AS delivery_district FROM pincode_areas
