SELECT id, retweet_count, (ntile(4) OVER (ORDER BY retweet_count, id))::INTEGER AS tile
FROM tweets
WHERE retweet_count IS NOT NULL
