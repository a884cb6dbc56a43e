-- needs: pincode_lookup, b2c_order_facts
-- Monthly top 20 providers by exact distinct orders (the job counts exactly), ties by provider key.
WITH counts AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, provider_key,
           CAST(count(DISTINCT network_order_id) AS DOUBLE) AS approx_orders
    FROM b2c_order_facts
    WHERE provider_key IS NOT NULL AND network_order_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY approx_orders DESC, provider_key ASC) AS INTEGER) AS rank
    FROM counts
)
SELECT month_start, rank, provider_key, approx_orders FROM ranked WHERE rank <= 20
