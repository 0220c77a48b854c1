-- Reference result of the encode ratings query, in DuckDB SQL.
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
ud AS (SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INTEGER AS user_idx, user_id FROM ms GROUP BY user_id),
idd AS (SELECT (row_number() OVER (ORDER BY count(*) DESC, item_id) - 1)::INTEGER AS item_idx, item_id FROM ms GROUP BY item_id)
SELECT ms.user_id, ms.item_id, rating, ts, user_idx, item_idx FROM ms JOIN ud USING (user_id) JOIN idd USING (item_id)
