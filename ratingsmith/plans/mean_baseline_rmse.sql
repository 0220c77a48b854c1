-- Reference result of the mean baseline rmse query, in DuckDB SQL.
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
)
SELECT (SELECT avg(rating) FROM s WHERE split = 'train') AS train_mean,
       (SELECT count(*) FROM s WHERE split = 'test')::BIGINT AS n_test,
       (SELECT sqrt(avg(power(rating - (SELECT avg(rating) FROM s WHERE split = 'train'), 2))) FROM s WHERE split = 'test') AS rmse
