-- needs: feed_order_days
SELECT feed, order_date, count(*) OVER (PARTITION BY feed) AS feed_days
FROM (SELECT DISTINCT feed, order_date FROM feed_order_days WHERE order_date >= DATE '2023-11-01')
