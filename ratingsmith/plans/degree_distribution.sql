-- Reference result of the degree distribution query, in DuckDB SQL.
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
d AS (
  SELECT 'user' AS side, count(*) AS degree FROM l GROUP BY user_id
  UNION ALL SELECT 'item', count(*) FROM l GROUP BY item_id
)
SELECT side, degree::BIGINT AS degree, count(*)::BIGINT AS n_entities,
       count(*) / sum(count(*)) OVER (PARTITION BY side) AS share
FROM d GROUP BY side, degree
