WITH complete AS (
    SELECT user_id, parent_asin AS item_id, rating, "timestamp" AS ts
    FROM raw_reviews
    WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL
      AND "timestamp" IS NOT NULL AND NOT isnan(rating)
),
latest AS (
    SELECT user_id, item_id, rating
    FROM complete
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1
),
kept AS (
    SELECT * FROM latest
    WHERE user_id IN (SELECT user_id FROM latest GROUP BY user_id HAVING count(*) >= 5)
      AND item_id IN (SELECT item_id FROM latest GROUP BY item_id HAVING count(*) >= 5)
),
finite AS (SELECT * FROM kept WHERE NOT isinf(rating)),
lengths AS (
    SELECT item_id, sqrt(sum(rating * rating)) AS length FROM finite GROUP BY item_id HAVING sum(rating * rating) > 0
),
pairs AS (
    SELECT a.item_id, b.item_id AS other, sum(a.rating * b.rating) AS dot, count(*) AS n_shared
    FROM finite a JOIN finite b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL
),
scored AS (
    SELECT item_id, other, round(dot / (x.length * y.length), 6) AS similarity, n_shared
    FROM pairs JOIN lengths x USING (item_id) JOIN lengths y ON y.item_id = other
)
SELECT
    item_id,
    CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other) AS INTEGER) AS rank,
    other AS similar_item_id,
    similarity,
    n_shared
FROM scored
QUALIFY rank <= 10
