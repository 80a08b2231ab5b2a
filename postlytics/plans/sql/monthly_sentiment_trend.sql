WITH scored AS (
    SELECT date_trunc('month', posted_at)::TIMESTAMP AS start, id, sentiment FROM {{scored_tweets}}
),
calendar AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM scored),
months AS (
    SELECT start, count(id) AS tweet_count, count(sentiment) AS scored, avg(sentiment) AS own_mean,
        sum(sum(sentiment)) OVER last_year / nullif(sum(count(sentiment)) OVER last_year, 0) AS trailing_mean
    FROM calendar LEFT JOIN scored USING (start)
    GROUP BY start
    WINDOW last_year AS (ORDER BY start ROWS 11 PRECEDING)
)
SELECT strftime(start, '%Y-%m') AS month, tweet_count, scored,
    if(abs(own_mean) < 1e-9, 0, own_mean) AS mean_sentiment,
    if(abs(trailing_mean) < 1e-9, 0, trailing_mean) AS trailing_sentiment
FROM months
