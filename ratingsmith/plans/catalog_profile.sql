-- Reference result of the catalog profile query, in DuckDB SQL.
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE parent_asin IS NULL)::BIGINT AS n_null_keys,
       count(DISTINCT parent_asin)::BIGINT AS n_keys,
       (SELECT count(*) FROM (SELECT parent_asin FROM product_meta WHERE parent_asin IS NOT NULL GROUP BY parent_asin HAVING count(*) > 1))::BIGINT AS n_repeated_keys,
       count(*) FILTER (WHERE title IS NULL OR title = '')::BIGINT AS n_no_title
FROM product_meta
