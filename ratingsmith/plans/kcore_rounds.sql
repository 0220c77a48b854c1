-- Reference result of the kcore rounds query, in DuckDB SQL.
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
SELECT round::INTEGER AS round, rows_before::BIGINT AS rows_before, rows_removed::BIGINT AS rows_removed, users_removed::BIGINT AS users_removed, items_removed::BIGINT AS items_removed FROM (
SELECT 1 AS round, (SELECT count(*) FROM r0) AS rows_before, (SELECT count(*) FROM r0) - (SELECT count(*) FROM r1) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r0) - (SELECT count(DISTINCT user_id) FROM r1) AS users_removed, (SELECT count(DISTINCT item_id) FROM r0) - (SELECT count(DISTINCT item_id) FROM r1) AS items_removed
UNION ALL SELECT 2 AS round, (SELECT count(*) FROM r1) AS rows_before, (SELECT count(*) FROM r1) - (SELECT count(*) FROM r2) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r1) - (SELECT count(DISTINCT user_id) FROM r2) AS users_removed, (SELECT count(DISTINCT item_id) FROM r1) - (SELECT count(DISTINCT item_id) FROM r2) AS items_removed
UNION ALL SELECT 3 AS round, (SELECT count(*) FROM r2) AS rows_before, (SELECT count(*) FROM r2) - (SELECT count(*) FROM r3) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r2) - (SELECT count(DISTINCT user_id) FROM r3) AS users_removed, (SELECT count(DISTINCT item_id) FROM r2) - (SELECT count(DISTINCT item_id) FROM r3) AS items_removed
UNION ALL SELECT 4 AS round, (SELECT count(*) FROM r3) AS rows_before, (SELECT count(*) FROM r3) - (SELECT count(*) FROM r4) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r3) - (SELECT count(DISTINCT user_id) FROM r4) AS users_removed, (SELECT count(DISTINCT item_id) FROM r3) - (SELECT count(DISTINCT item_id) FROM r4) AS items_removed
UNION ALL SELECT 5 AS round, (SELECT count(*) FROM r4) AS rows_before, (SELECT count(*) FROM r4) - (SELECT count(*) FROM r5) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r4) - (SELECT count(DISTINCT user_id) FROM r5) AS users_removed, (SELECT count(DISTINCT item_id) FROM r4) - (SELECT count(DISTINCT item_id) FROM r5) AS items_removed
UNION ALL SELECT 6 AS round, (SELECT count(*) FROM r5) AS rows_before, (SELECT count(*) FROM r5) - (SELECT count(*) FROM r6) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r5) - (SELECT count(DISTINCT user_id) FROM r6) AS users_removed, (SELECT count(DISTINCT item_id) FROM r5) - (SELECT count(DISTINCT item_id) FROM r6) AS items_removed
UNION ALL SELECT 7 AS round, (SELECT count(*) FROM r6) AS rows_before, (SELECT count(*) FROM r6) - (SELECT count(*) FROM r7) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r6) - (SELECT count(DISTINCT user_id) FROM r7) AS users_removed, (SELECT count(DISTINCT item_id) FROM r6) - (SELECT count(DISTINCT item_id) FROM r7) AS items_removed
UNION ALL SELECT 8 AS round, (SELECT count(*) FROM r7) AS rows_before, (SELECT count(*) FROM r7) - (SELECT count(*) FROM r8) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r7) - (SELECT count(DISTINCT user_id) FROM r8) AS users_removed, (SELECT count(DISTINCT item_id) FROM r7) - (SELECT count(DISTINCT item_id) FROM r8) AS items_removed
UNION ALL SELECT 9 AS round, (SELECT count(*) FROM r8) AS rows_before, (SELECT count(*) FROM r8) - (SELECT count(*) FROM r9) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r8) - (SELECT count(DISTINCT user_id) FROM r9) AS users_removed, (SELECT count(DISTINCT item_id) FROM r8) - (SELECT count(DISTINCT item_id) FROM r9) AS items_removed
UNION ALL SELECT 10 AS round, (SELECT count(*) FROM r9) AS rows_before, (SELECT count(*) FROM r9) - (SELECT count(*) FROM r10) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r9) - (SELECT count(DISTINCT user_id) FROM r10) AS users_removed, (SELECT count(DISTINCT item_id) FROM r9) - (SELECT count(DISTINCT item_id) FROM r10) AS items_removed
UNION ALL SELECT 11 AS round, (SELECT count(*) FROM r10) AS rows_before, (SELECT count(*) FROM r10) - (SELECT count(*) FROM r11) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r10) - (SELECT count(DISTINCT user_id) FROM r11) AS users_removed, (SELECT count(DISTINCT item_id) FROM r10) - (SELECT count(DISTINCT item_id) FROM r11) AS items_removed
UNION ALL SELECT 12 AS round, (SELECT count(*) FROM r11) AS rows_before, (SELECT count(*) FROM r11) - (SELECT count(*) FROM r12) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r11) - (SELECT count(DISTINCT user_id) FROM r12) AS users_removed, (SELECT count(DISTINCT item_id) FROM r11) - (SELECT count(DISTINCT item_id) FROM r12) AS items_removed
UNION ALL SELECT 13 AS round, (SELECT count(*) FROM r12) AS rows_before, (SELECT count(*) FROM r12) - (SELECT count(*) FROM r13) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r12) - (SELECT count(DISTINCT user_id) FROM r13) AS users_removed, (SELECT count(DISTINCT item_id) FROM r12) - (SELECT count(DISTINCT item_id) FROM r13) AS items_removed
UNION ALL SELECT 14 AS round, (SELECT count(*) FROM r13) AS rows_before, (SELECT count(*) FROM r13) - (SELECT count(*) FROM r14) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r13) - (SELECT count(DISTINCT user_id) FROM r14) AS users_removed, (SELECT count(DISTINCT item_id) FROM r13) - (SELECT count(DISTINCT item_id) FROM r14) AS items_removed
UNION ALL SELECT 15 AS round, (SELECT count(*) FROM r14) AS rows_before, (SELECT count(*) FROM r14) - (SELECT count(*) FROM r15) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r14) - (SELECT count(DISTINCT user_id) FROM r15) AS users_removed, (SELECT count(DISTINCT item_id) FROM r14) - (SELECT count(DISTINCT item_id) FROM r15) AS items_removed
UNION ALL SELECT 16 AS round, (SELECT count(*) FROM r15) AS rows_before, (SELECT count(*) FROM r15) - (SELECT count(*) FROM r16) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r15) - (SELECT count(DISTINCT user_id) FROM r16) AS users_removed, (SELECT count(DISTINCT item_id) FROM r15) - (SELECT count(DISTINCT item_id) FROM r16) AS items_removed
UNION ALL SELECT 17 AS round, (SELECT count(*) FROM r16) AS rows_before, (SELECT count(*) FROM r16) - (SELECT count(*) FROM r17) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r16) - (SELECT count(DISTINCT user_id) FROM r17) AS users_removed, (SELECT count(DISTINCT item_id) FROM r16) - (SELECT count(DISTINCT item_id) FROM r17) AS items_removed
UNION ALL SELECT 18 AS round, (SELECT count(*) FROM r17) AS rows_before, (SELECT count(*) FROM r17) - (SELECT count(*) FROM r18) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r17) - (SELECT count(DISTINCT user_id) FROM r18) AS users_removed, (SELECT count(DISTINCT item_id) FROM r17) - (SELECT count(DISTINCT item_id) FROM r18) AS items_removed
UNION ALL SELECT 19 AS round, (SELECT count(*) FROM r18) AS rows_before, (SELECT count(*) FROM r18) - (SELECT count(*) FROM r19) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r18) - (SELECT count(DISTINCT user_id) FROM r19) AS users_removed, (SELECT count(DISTINCT item_id) FROM r18) - (SELECT count(DISTINCT item_id) FROM r19) AS items_removed
UNION ALL SELECT 20 AS round, (SELECT count(*) FROM r19) AS rows_before, (SELECT count(*) FROM r19) - (SELECT count(*) FROM r20) AS rows_removed, (SELECT count(DISTINCT user_id) FROM r19) - (SELECT count(DISTINCT user_id) FROM r20) AS users_removed, (SELECT count(DISTINCT item_id) FROM r19) - (SELECT count(DISTINCT item_id) FROM r20) AS items_removed
) WHERE rows_removed > 0
