SELECT year,
    CASE
        WHEN starts_with(text, 'RT @') THEN 'retweet'
        WHEN starts_with(text, '.@') THEN 'public'
        WHEN starts_with(text, '@') THEN 'reply'
        ELSE 'other'
    END AS kind,
    count(*) AS cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY year) AS share,
    count(*) FILTER (len(entities.hashtags) > 0) AS with_hashtags,
    count(*) FILTER (len(entities.media) > 0) AS with_media,
    count(*) FILTER (len(entities.urls) > 0) AS with_urls,
    count(*) FILTER (len(entities.user_mentions) > 0) AS with_mentions
FROM {{displayed_tweets}}
GROUP BY year, kind
