SELECT user_id, count(*) AS tweet_count,
    count(*) FILTER (sentiment > 0) AS positive,
    count(*) FILTER (sentiment = 0) AS neutral,
    count(*) FILTER (sentiment < 0) AS negative,
    if(abs(avg(sentiment)) < 1e-9, 0, avg(sentiment)) AS mean_sentiment
FROM {{scored_tweets}}
GROUP BY user_id
