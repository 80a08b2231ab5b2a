SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY retweet_count DESC, id))::INTEGER AS rank,
    id, retweet_count
FROM (
    SELECT user_id, id, max(retweet_count) AS retweet_count
    FROM tweets
    WHERE retweet_count IS NOT NULL AND NOT starts_with(coalesce(text, ''), 'RT @')
    GROUP BY user_id, id
)
QUALIFY rank <= 5
