-- Reference result of the catalog coverage query, in DuckDB SQL.
WITH uf AS (SELECT user_id, features AS fu FROM user_factors),
itf AS (SELECT parent_asin AS item_id, features AS fi FROM item_factors),
scored AS (
  SELECT uf.user_id, itf.item_id, list_sum(list_transform(list_zip(fu, fi), lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) AS score FROM uf, itf
),
top AS (
  SELECT user_id, rank::INTEGER AS rank, item_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM scored
  ) WHERE rank <= 10
),
ti AS (SELECT parent_asin AS item_id, min(title) AS title FROM product_meta WHERE parent_asin IS NOT NULL GROUP BY parent_asin)
SELECT (SELECT count(*) FROM ti)::BIGINT AS n_catalog_items,
       (SELECT count(DISTINCT item_id) FROM top)::BIGINT AS n_listed_items,
       (SELECT count(DISTINCT item_id) FROM top WHERE item_id IN (SELECT item_id FROM ti))::BIGINT AS n_listed_in_catalog,
       CASE WHEN (SELECT count(*) FROM ti) = 0 THEN NULL
            ELSE (SELECT count(DISTINCT item_id) FROM top WHERE item_id IN (SELECT item_id FROM ti)) / (SELECT count(*) FROM ti)::DOUBLE END AS coverage
