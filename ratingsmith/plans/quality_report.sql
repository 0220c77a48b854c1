-- Reference result of the quality report query, in DuckDB SQL.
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
)
SELECT rule, violations::BIGINT AS violations, violations = 0 AS passed FROM (
SELECT 'rating_range' AS rule, count(*) FILTER (WHERE rating IS NOT NULL AND (isnan(rating) OR rating < 1 OR rating > 5)) AS violations FROM ms
UNION ALL SELECT 'no_nulls', count(*) FILTER (WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL) FROM ms
UNION ALL SELECT 'unique_pairs', count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ms)) FROM ms
UNION ALL SELECT 'non_empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM ms
)
