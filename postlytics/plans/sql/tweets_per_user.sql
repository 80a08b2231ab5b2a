SELECT user_id, first(screen_name ORDER BY id, screen_name) AS screen_name, count(*) AS tweet_count
FROM tweets
GROUP BY user_id
ORDER BY tweet_count DESC
