SELECT column_name, count(value) AS cnt, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM unnest(['tweet_count', 'retweet_count', 'public_count', 'mention_count', 'replies_received'])
    AS described(column_name)
LEFT JOIN (
    SELECT column_name, value::DOUBLE AS value
    FROM {{account_profile}}
    UNPIVOT (
        value FOR column_name IN (tweet_count, retweet_count, public_count, mention_count, replies_received)
    )
) USING (column_name)
GROUP BY column_name
