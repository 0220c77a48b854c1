-- Reference result of the parse review lines query, in DuckDB SQL.
WITH fp AS (
  SELECT *,
    CASE WHEN ok AND json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
    CASE WHEN ok AND json_type(j, '$.parent_asin') = 'VARCHAR' THEN json_extract_string(j, '$.parent_asin') END AS item_id,
    CASE WHEN ok AND json_type(j, '$.rating') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.rating')::DOUBLE END AS rating,
    CASE WHEN ok AND json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.timestamp')::BIGINT END AS ts
  FROM (
    SELECT *, CASE WHEN ok THEN line ELSE '{}' END AS j
    FROM (SELECT *, coalesce(json_type(CASE WHEN json_valid(line) THEN line ELSE 'null' END) = 'OBJECT', false) AS ok FROM review_feed)
  )
)
SELECT event_id, received_at AT TIME ZONE 'UTC' AS received_at, user_id, item_id, rating, ts FROM fp
