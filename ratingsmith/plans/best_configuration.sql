-- Reference result of the best configuration query, in DuckDB SQL.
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
t AS (SELECT user_id, item_id, rating FROM s WHERE split = 'test'),
uf AS (SELECT user_id, features AS fu FROM user_factors),
itf AS (SELECT parent_asin AS item_id, features AS fi FROM item_factors),
cand AS (
  SELECT unnest([2, 5, 10]) AS n_factors,
         unnest([rmse_2, rmse_5, rmse_10]) AS rmse
  FROM (SELECT sqrt(avg(power(rating - list_sum(list_transform(list_zip(list_slice(fu, 1, 2), list_slice(fi, 1, 2)), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)), 2))) AS rmse_2, sqrt(avg(power(rating - list_sum(list_transform(list_zip(list_slice(fu, 1, 5), list_slice(fi, 1, 5)), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)), 2))) AS rmse_5, sqrt(avg(power(rating - list_sum(list_transform(list_zip(list_slice(fu, 1, 10), list_slice(fi, 1, 10)), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)), 2))) AS rmse_10 FROM t JOIN uf USING (user_id) JOIN itf USING (item_id))
),
best AS (SELECT n_factors FROM cand WHERE rmse IS NOT NULL ORDER BY rmse, n_factors LIMIT 1)
SELECT n_factors::INTEGER AS n_factors, rmse FROM cand WHERE n_factors IN (SELECT n_factors FROM best)
