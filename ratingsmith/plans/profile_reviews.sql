-- Reference result of the profile reviews query, in DuckDB SQL.
SELECT n_reviews, n_users, n_items,
       n_reviews / (n_users::DOUBLE * n_items) AS density, 1 - n_reviews / (n_users::DOUBLE * n_items) AS sparsity
FROM (
  SELECT count(*)::BIGINT AS n_reviews,
         (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_users,
         (count(DISTINCT parent_asin) + max(CASE WHEN parent_asin IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_items
  FROM raw_reviews
)
