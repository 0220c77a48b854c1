-- Reference result of the rating histogram query, in DuckDB SQL.
SELECT rating, count(*)::BIGINT AS n FROM raw_reviews GROUP BY rating
