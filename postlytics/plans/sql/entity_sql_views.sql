SELECT screen_name, name, count(*) AS cnt
FROM {{tweet_mentions}}
GROUP BY screen_name, name
