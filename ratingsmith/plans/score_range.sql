-- Reference result of the score range query, in DuckDB SQL.
WITH uf AS (SELECT user_id, features AS fu FROM user_factors),
itf AS (SELECT parent_asin AS item_id, features AS fi FROM item_factors),
scored AS (
  SELECT uf.user_id, itf.item_id, list_sum(list_transform(list_zip(fu, fi), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) AS score FROM uf, itf
),
top AS (
  SELECT user_id, rank::INTEGER AS rank, item_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM scored
  ) WHERE rank <= 10
)
SELECT count(*)::BIGINT AS n_scores, count(*) FILTER (WHERE score < 1)::BIGINT AS n_below,
       count(*) FILTER (WHERE score > 5)::BIGINT AS n_above, min(score) AS min_score, max(score) AS max_score FROM top
