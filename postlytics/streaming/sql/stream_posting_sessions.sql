WITH gaps AS (
    SELECT user_id, created_at,
        created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS gap
    FROM tweets
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY created_at) AS burst
    FROM gaps
)
SELECT user_id,
    make_timestamp(min(created_at) * 1000000) AS session_start,
    make_timestamp(max(created_at) * 1000000) AS session_end,
    count(*) AS tweet_count
FROM numbered
GROUP BY user_id, burst
