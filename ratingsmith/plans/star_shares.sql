-- Reference result of the star shares query, in DuckDB SQL.
WITH s AS (SELECT unnest([1, 2, 3, 4, 5]) AS star),
c AS (SELECT rating, count(*) AS n FROM raw_reviews WHERE rating IN (1, 2, 3, 4, 5) GROUP BY rating),
j AS (SELECT star::INTEGER AS star, coalesce(n, 0)::BIGINT AS n FROM s LEFT JOIN c ON s.star = c.rating)
SELECT star, n, CASE WHEN sum(n) OVER () = 0 THEN NULL ELSE n / sum(n) OVER () END AS share FROM j
