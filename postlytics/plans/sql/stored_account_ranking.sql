SELECT *, rank() OVER (ORDER BY retweet_count DESC NULLS LAST) AS rank
FROM tweet_user
WHERE screen_name <> 'null'
ORDER BY rank
