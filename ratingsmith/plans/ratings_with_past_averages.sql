WITH complete AS (
    SELECT user_id, parent_asin AS item_id, rating, "timestamp" AS ts
    FROM raw_reviews
    WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL
      AND "timestamp" IS NOT NULL AND NOT isnan(rating)
),
latest AS (
    SELECT *
    FROM complete
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1
),
kept AS (
    SELECT * FROM latest
    WHERE user_id IN (SELECT user_id FROM latest GROUP BY user_id HAVING count(*) >= 5)
      AND item_id IN (SELECT item_id FROM latest GROUP BY item_id HAVING count(*) >= 5)
),
history AS (SELECT DISTINCT * FROM complete WHERE NOT isinf(rating)),
by_user AS (
    SELECT k.user_id, k.ts, count(h.ts) AS n, avg(h.rating) AS mean
    FROM (SELECT DISTINCT user_id, ts FROM kept) k LEFT JOIN history h ON h.user_id = k.user_id AND h.ts < k.ts
    GROUP BY ALL
),
by_item AS (
    SELECT k.item_id, k.ts, count(h.ts) AS n, avg(h.rating) AS mean
    FROM (SELECT DISTINCT item_id, ts FROM kept) k LEFT JOIN history h ON h.item_id = k.item_id AND h.ts < k.ts
    GROUP BY ALL
)
SELECT
    k.user_id, k.item_id, k.rating, k.ts,
    u.n AS user_n_before, u.mean AS user_mean_before,
    i.n AS item_n_before, i.mean AS item_mean_before
FROM kept k
JOIN by_user u ON u.user_id = k.user_id AND u.ts = k.ts
JOIN by_item i ON i.item_id = k.item_id AND i.ts = k.ts
