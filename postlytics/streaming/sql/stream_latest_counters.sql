SELECT id,
    make_timestamp(epoch_us(min(fetched_at))) AS first_fetched_at,
    make_timestamp(epoch_us(max(fetched_at))) AS last_fetched_at,
    last(retweet_count ORDER BY fetched_at) AS retweet_count,
    last(favorite_count ORDER BY fetched_at) AS favorite_count,
    last(retweet_count ORDER BY fetched_at) - first(retweet_count ORDER BY fetched_at) AS retweet_growth
FROM tweet_updates
GROUP BY id
