-- Reference result of the exclude seen top n query, in DuckDB SQL.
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
)
SELECT user_id, rank::INTEGER AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM scored
) WHERE rank <= 10
