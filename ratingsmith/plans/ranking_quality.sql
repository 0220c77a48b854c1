-- Reference result of the ranking quality query, in DuckDB SQL.
WITH p AS (
  SELECT user_id, parent_asin AS item_id, rating, "timestamp" AS ts FROM raw_reviews
),
c AS (
  SELECT * FROM p
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating)
),
l AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn FROM c
  ) WHERE rn = 1
),
ms AS (
  SELECT * FROM l
  WHERE user_id IN (SELECT user_id FROM l GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM l GROUP BY item_id HAVING count(*) >= 5)
),
s AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('42|' || user_id || '|' || item_id), 1, 8))::BIGINT % 100 < 80
                 THEN 'train' ELSE 'test' END AS split
  FROM ms
),
uf AS (SELECT user_id, features AS fu FROM user_factors),
itf AS (SELECT parent_asin AS item_id, features AS fi FROM item_factors),
seen AS (SELECT user_id, item_id FROM s WHERE split = 'train'),
scored AS (
  SELECT uf.user_id, itf.item_id, list_sum(list_transform(list_zip(fu, fi), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) AS score FROM uf, itf
  WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_id = uf.user_id AND seen.item_id = itf.item_id)
),
rel AS (SELECT user_id, item_id FROM s WHERE split = 'test' AND user_id IN (SELECT user_id FROM uf)),
popular AS (
  SELECT u.user_id, i.item_id, i.n AS score
  FROM (SELECT DISTINCT user_id FROM rel) u, (SELECT item_id, count(*) AS n FROM seen GROUP BY item_id) i
  WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_id = u.user_id AND seen.item_id = i.item_id)
),
lists AS (
  SELECT *, row_number() OVER (PARTITION BY method, user_id ORDER BY score DESC, item_id) AS rank
  FROM (SELECT 'model' AS method, * FROM scored UNION ALL SELECT 'popular', * FROM popular)
),
hits AS (
  SELECT method, user_id, count(*) AS n, sum(1 / log2(rank + 1)) AS gain
  FROM lists JOIN rel USING (user_id, item_id) WHERE rank <= 10 GROUP BY ALL
),
wanted AS (
  SELECT user_id, count(*) AS n, list_sum(list_transform(range(1, least(10, count(*)) + 1), lambda r: 1 / log2(r + 1))) AS ideal
  FROM rel GROUP BY user_id
)
SELECT method, count(wanted.user_id) AS n_users, avg(coalesce(hits.n, 0) / 10) AS precision_at_10,
  avg(coalesce(hits.n, 0) / wanted.n) AS recall_at_10, avg(coalesce(gain, 0) / ideal) AS ndcg_at_10
FROM (VALUES ('model'), ('popular')) AS m(method) LEFT JOIN wanted ON true LEFT JOIN hits USING (method, user_id)
GROUP BY method
