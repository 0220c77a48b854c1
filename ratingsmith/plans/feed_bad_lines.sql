-- Reference result of the feed bad lines query, in DuckDB SQL.
WITH fe AS (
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
)
SELECT event_id, file_name, line_no, received_at AT TIME ZONE 'UTC' AS received_at, reason FROM fr WHERE reason IS NOT NULL
