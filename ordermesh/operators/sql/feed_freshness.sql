-- needs: feed_order_days
-- Rows per feed in the month four weeks before the morning after the latest retail order day.
WITH check_month_row AS (
    SELECT CAST(date_trunc('month', max(order_date) + 1 - 28) AS DATE) AS check_month
    FROM feed_order_days WHERE feed = 'b2c'
)
SELECT f.feed, a.check_month,
       count(d.order_date) AS rows,
       count(d.order_date) > 0 AS fresh
FROM (VALUES ('b2c'), ('b2b'), ('voucher'), ('logistics')) f(feed)
CROSS JOIN check_month_row a
LEFT JOIN feed_order_days d
  ON d.feed = f.feed AND year(d.order_date) = year(a.check_month) AND month(d.order_date) = month(a.check_month)
GROUP BY f.feed, a.check_month
