SELECT source, target, kind, count(*) AS cnt,
    make_timestamp(min(created_at) * 1000000) AS first_at,
    make_timestamp(max(created_at) * 1000000) AS last_at
FROM {{tweet_interactions}}
GROUP BY source, target, kind
