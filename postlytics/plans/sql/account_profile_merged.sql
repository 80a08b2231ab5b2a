SELECT screen_name, max(name) AS name, max(tweet_count) AS tweet_count,
    max(retweet_count) AS retweet_count, max(public_count) AS public_count,
    max(mention_count) AS mention_count, max(replies_received) AS replies_received
FROM (
    SELECT screen_name, count(*) AS tweet_count FROM tweets GROUP BY screen_name
    UNION ALL BY NAME {{retweet_source_counts}}
    UNION ALL BY NAME {{public_counts}}
    UNION ALL BY NAME {{mention_counts}}
    UNION ALL BY NAME {{replies_received}}
)
WHERE screen_name <> 'null'
GROUP BY screen_name
