-- needs: feed_order_days
SELECT feed, order_date, count(*) AS rows FROM feed_order_days WHERE order_date >= DATE '2023-11-01' GROUP BY ALL
