SELECT date_trunc('hour', posted_at) AS hour_start, count(*) AS tweet_count,
    count(*) FILTER (starts_with(text, 'RT @')) AS retweets,
    count(*) FILTER (starts_with(text, '@')) AS replies,
    count(*) FILTER (starts_with(text, '.@')) AS public_posts
FROM {{displayed_tweets}}
GROUP BY hour_start
