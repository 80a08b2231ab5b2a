SELECT grain, bucket, count(*) AS cnt
FROM (
    SELECT unnest(['hour', 'month', 'year']) AS grain,
        unnest(string_split(strftime(posted_at, '%H %m %Y'), ' ')) AS bucket
    FROM {{displayed_tweets}}
)
GROUP BY grain, bucket
