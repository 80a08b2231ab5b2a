SELECT (day - age::INTEGER)::TIMESTAMP AS period_start, count(*) AS scored,
    count(*) FILTER (sentiment < 0) AS negative,
    if(abs(avg(sentiment)) < 1e-9, 0, avg(sentiment)) AS mean_sentiment
FROM (SELECT posted_at::DATE AS day, unnest(range(7)) AS age, sentiment FROM {{scored_tweets}})
WHERE sentiment IS NOT NULL
GROUP BY period_start
