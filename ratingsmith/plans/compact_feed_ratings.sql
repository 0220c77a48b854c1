-- Reference result of the compact feed ratings query, in DuckDB SQL.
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
fe AS (
  SELECT event_id, file_name, line_no, received_at, line FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, file_name, line_no) AS rn FROM review_feed
  ) WHERE rn = 1
),
fp AS (
  SELECT *,
    CASE WHEN ok AND json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
    CASE WHEN ok AND json_type(j, '$.parent_asin') = 'VARCHAR' THEN json_extract_string(j, '$.parent_asin') END AS item_id,
    CASE WHEN ok AND json_type(j, '$.rating') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.rating')::DOUBLE END AS rating,
    CASE WHEN ok AND json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.timestamp')::BIGINT END AS ts
  FROM (
    SELECT *, CASE WHEN ok THEN line ELSE '{}' END AS j
    FROM (SELECT *, coalesce(json_type(CASE WHEN json_valid(line) THEN line ELSE 'null' END) = 'OBJECT', false) AS ok FROM fe)
  )
),
fr AS (
  SELECT *, CASE WHEN NOT ok THEN 'malformed'
                 WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'missing_field'
                 WHEN rating < 1 OR rating > 5 THEN 'out_of_range' END AS reason
  FROM fp
),
acc AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
    FROM fr WHERE reason IS NULL
  ) WHERE rn = 1
),
u AS (SELECT * FROM l UNION ALL SELECT * FROM acc),
h AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn FROM u
  ) WHERE rn = 1
)
SELECT
  (SELECT count(*) FROM h) AS n_rows,
  (SELECT count(*) FROM h ANTI JOIN l USING (user_id, item_id)) AS n_added,
  (SELECT count(*) FROM h JOIN l USING (user_id, item_id) WHERE h.rating <> l.rating OR h.ts <> l.ts) AS n_replaced,
  2 AS n_versions
