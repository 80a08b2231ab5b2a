SELECT id, screen_name, text, retweet_count, rank() OVER (ORDER BY retweet_count DESC NULLS LAST) AS rank
FROM tweets
ORDER BY rank
