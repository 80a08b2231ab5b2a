SELECT year,
    CASE WHEN sentiment < 0 THEN 'negative' WHEN sentiment = 0 THEN 'neutral' ELSE 'positive' END AS tone,
    count(*) AS tweet_count, avg(retweet_count) AS mean_retweets, avg(favorite_count) AS mean_favorites,
    list(retweet_count ORDER BY retweet_count NULLS LAST)[count(retweet_count) // 2 + 1] AS median_retweets
FROM {{scored_tweets}}
WHERE sentiment IS NOT NULL AND NOT starts_with(text, 'RT @')
GROUP BY year, tone
