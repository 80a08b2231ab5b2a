SELECT target AS screen_name,
    count(*) FILTER (kind = 'post') AS tweet_count,
    count(*) FILTER (kind = 'retweet') AS retweet_count,
    count(*) FILTER (kind = 'public') AS public_count,
    count(*) FILTER (kind = 'mention') AS mention_count,
    count(*) FILTER (kind = 'reply') AS replies_received
FROM (SELECT target, kind FROM {{tweet_interactions}} UNION ALL SELECT screen_name, 'post' FROM tweets)
WHERE target <> 'null'
GROUP BY target
