WITH dated AS (
    SELECT user_id, CAST(date_trunc('month', epoch_ms("timestamp")) AS DATE) AS month
    FROM raw_reviews
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
active AS (SELECT DISTINCT user_id, month FROM dated),
returning_users AS (
    SELECT a.month, count(*) AS n
    FROM active a JOIN active b ON b.user_id = a.user_id AND b.month = a.month - INTERVAL 1 MONTH
    GROUP BY a.month
)
SELECT month, count(*) AS n_reviews, count(DISTINCT user_id) AS n_reviewers, coalesce(any_value(r.n), 0) AS n_returning
FROM dated LEFT JOIN returning_users r USING (month)
GROUP BY month
