SELECT feed, CAST(landed_at AS DATE) AS arrival_day,
       CAST(date_diff('day', CAST(try_strptime(substr(order_time, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE), CAST(landed_at AS DATE)) AS INTEGER) AS days_late,
       count(*) AS lines
FROM feed_arrivals
GROUP BY ALL
