SELECT handle AS screen_name, count(*) AS tweet_count, count(DISTINCT user_id) AS authors,
    count(*) FILTER (sentiment < 0) AS negative,
    if(abs(avg(sentiment)) < 1e-9, 0, avg(sentiment)) AS mean_sentiment
FROM (
    SELECT user_id, sentiment,
        unnest(list_distinct([mention.screen_name FOR mention IN entities.user_mentions])) AS handle
    FROM {{scored_tweets}}
)
WHERE sentiment IS NOT NULL AND handle IS NOT NULL
GROUP BY handle
