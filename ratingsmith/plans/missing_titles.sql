-- Reference result of the missing titles query, in DuckDB SQL.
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
ti AS (SELECT parent_asin AS item_id, min(title) AS title FROM product_meta WHERE parent_asin IS NOT NULL GROUP BY parent_asin)
SELECT r.item_id, count(*)::BIGINT AS n_ratings, bool_or(ti.item_id IS NOT NULL) AS in_catalog
FROM ms r LEFT JOIN ti ON r.item_id = ti.item_id
WHERE ti.title IS NULL
GROUP BY r.item_id
