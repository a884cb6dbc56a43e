-- needs: pincode_lookup, b2c_order_facts
WITH held AS (SELECT DISTINCT network_order_id AS o, sub_category AS s FROM b2c_order_facts
              WHERE network_order_id IS NOT NULL AND sub_category <> '' AND upper(sub_category) <> 'UNDEFINED'),
single AS (SELECT s, count(*) AS n FROM held GROUP BY s),
pairs AS (SELECT a.s AS a, b.s AS b, count(*) AS n FROM held a JOIN held b ON a.o = b.o AND a.s < b.s GROUP BY 1, 2)
SELECT a AS sub_category_a, b AS sub_category_b, pairs.n AS orders_together, x.n AS orders_a, y.n AS orders_b,
       CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT o) FROM held) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN single x ON x.s = a JOIN single y ON y.s = b
