-- Reference result of the quarantine reviews query, in DuckDB SQL.
WITH p AS (
  SELECT user_id, parent_asin AS item_id, rating, "timestamp" AS ts FROM raw_reviews
),
q AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
  FROM p
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
)
SELECT user_id, item_id, rating, ts, 'incomplete' AS reason FROM p
WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL OR isnan(rating)
UNION ALL SELECT user_id, item_id, rating, ts, 'superseded' FROM q WHERE rn > 1
UNION ALL SELECT user_id, item_id, rating, ts, 'out_of_range' FROM q WHERE rn = 1 AND (rating < 1 OR rating > 5)
