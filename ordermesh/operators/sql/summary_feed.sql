-- needs: pincode_lookup, b2c_order_facts, b2b_order_facts, voucher_order_facts, logistics_facts, district_orders, b2b_district_orders, voucher_district_orders, logistics_district_orders, monthly_district_orders
-- Monthly transactions per domain with their landing-page records.
WITH sums AS (
    SELECT domain_name, strftime(make_date(order_year, order_month, 1), '%Y-%m-%d') AS period,
           CAST(sum(total_orders_delivered) AS BIGINT) AS transactions
    FROM monthly_district_orders
    GROUP BY domain_name, order_year, order_month
)
SELECT domain_name, period, transactions,
       '[' || transactions || ', "' || domain_name || '", "' || period || '", ' || transactions || ']' AS record
FROM sums
