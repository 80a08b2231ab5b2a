WITH posts AS (SELECT DISTINCT id, user_id, created_at, in_reply_to_status_id FROM tweets),
pairs AS (
    SELECT parent.user_id, reply.created_at - parent.created_at AS delay
    FROM posts AS reply JOIN posts AS parent ON parent.id = reply.in_reply_to_status_id
    WHERE reply.user_id <> parent.user_id AND reply.created_at >= parent.created_at
)
SELECT user_id, count(*) AS replies, min(delay) AS min_delay,
    list(delay ORDER BY delay)[count(*) // 2 + 1] AS median_delay, max(delay) AS max_delay
FROM pairs
GROUP BY user_id
