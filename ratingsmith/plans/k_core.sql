-- Reference result of the k core query, in DuckDB SQL.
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
r0 AS MATERIALIZED (SELECT * FROM l),
r1 AS MATERIALIZED (
  SELECT * FROM r0
  WHERE user_id IN (SELECT user_id FROM r0 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r0 GROUP BY item_id HAVING count(*) >= 5)
),
r2 AS MATERIALIZED (
  SELECT * FROM r1
  WHERE user_id IN (SELECT user_id FROM r1 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r1 GROUP BY item_id HAVING count(*) >= 5)
),
r3 AS MATERIALIZED (
  SELECT * FROM r2
  WHERE user_id IN (SELECT user_id FROM r2 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r2 GROUP BY item_id HAVING count(*) >= 5)
),
r4 AS MATERIALIZED (
  SELECT * FROM r3
  WHERE user_id IN (SELECT user_id FROM r3 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r3 GROUP BY item_id HAVING count(*) >= 5)
),
r5 AS MATERIALIZED (
  SELECT * FROM r4
  WHERE user_id IN (SELECT user_id FROM r4 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r4 GROUP BY item_id HAVING count(*) >= 5)
),
r6 AS MATERIALIZED (
  SELECT * FROM r5
  WHERE user_id IN (SELECT user_id FROM r5 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r5 GROUP BY item_id HAVING count(*) >= 5)
),
r7 AS MATERIALIZED (
  SELECT * FROM r6
  WHERE user_id IN (SELECT user_id FROM r6 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r6 GROUP BY item_id HAVING count(*) >= 5)
),
r8 AS MATERIALIZED (
  SELECT * FROM r7
  WHERE user_id IN (SELECT user_id FROM r7 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r7 GROUP BY item_id HAVING count(*) >= 5)
),
r9 AS MATERIALIZED (
  SELECT * FROM r8
  WHERE user_id IN (SELECT user_id FROM r8 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r8 GROUP BY item_id HAVING count(*) >= 5)
),
r10 AS MATERIALIZED (
  SELECT * FROM r9
  WHERE user_id IN (SELECT user_id FROM r9 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r9 GROUP BY item_id HAVING count(*) >= 5)
),
r11 AS MATERIALIZED (
  SELECT * FROM r10
  WHERE user_id IN (SELECT user_id FROM r10 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r10 GROUP BY item_id HAVING count(*) >= 5)
),
r12 AS MATERIALIZED (
  SELECT * FROM r11
  WHERE user_id IN (SELECT user_id FROM r11 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r11 GROUP BY item_id HAVING count(*) >= 5)
),
r13 AS MATERIALIZED (
  SELECT * FROM r12
  WHERE user_id IN (SELECT user_id FROM r12 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r12 GROUP BY item_id HAVING count(*) >= 5)
),
r14 AS MATERIALIZED (
  SELECT * FROM r13
  WHERE user_id IN (SELECT user_id FROM r13 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r13 GROUP BY item_id HAVING count(*) >= 5)
),
r15 AS MATERIALIZED (
  SELECT * FROM r14
  WHERE user_id IN (SELECT user_id FROM r14 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r14 GROUP BY item_id HAVING count(*) >= 5)
),
r16 AS MATERIALIZED (
  SELECT * FROM r15
  WHERE user_id IN (SELECT user_id FROM r15 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r15 GROUP BY item_id HAVING count(*) >= 5)
),
r17 AS MATERIALIZED (
  SELECT * FROM r16
  WHERE user_id IN (SELECT user_id FROM r16 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r16 GROUP BY item_id HAVING count(*) >= 5)
),
r18 AS MATERIALIZED (
  SELECT * FROM r17
  WHERE user_id IN (SELECT user_id FROM r17 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r17 GROUP BY item_id HAVING count(*) >= 5)
),
r19 AS MATERIALIZED (
  SELECT * FROM r18
  WHERE user_id IN (SELECT user_id FROM r18 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r18 GROUP BY item_id HAVING count(*) >= 5)
),
r20 AS MATERIALIZED (
  SELECT * FROM r19
  WHERE user_id IN (SELECT user_id FROM r19 GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM r19 GROUP BY item_id HAVING count(*) >= 5)
)
SELECT user_id, item_id, rating, ts FROM r20
