-- needs: pincode_lookup, b2c_order_facts, category_orders, subcategory_orders
-- Orders per category, sub-category and delivery district, with ALL rows from the category mart.
SELECT order_date, category, 'ALL' AS sub_category, delivery_district, delivery_state, delivery_state_code,
       CAST(sum(total_orders_delivered) AS BIGINT) AS total_orders_delivered
FROM category_orders GROUP BY ALL
UNION
SELECT order_date, category, sub_category, delivery_district, delivery_state, delivery_state_code,
       CAST(sum(total_orders_delivered) AS BIGINT)
FROM subcategory_orders GROUP BY ALL
