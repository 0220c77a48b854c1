-- Reference result of the incomplete rows query, in DuckDB SQL.
WITH p AS (
  SELECT user_id, parent_asin AS item_id, rating, "timestamp" AS ts FROM raw_reviews
)
SELECT user_id, item_id, rating, ts FROM p WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL
