-- Reference result of the dedupe feed events query, in DuckDB SQL.
WITH fe AS (
  SELECT event_id, file_name, line_no, received_at, line FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, file_name, line_no) AS rn FROM review_feed
  ) WHERE rn = 1
)
SELECT event_id, file_name, line_no, received_at AT TIME ZONE 'UTC' AS received_at, line FROM fe
