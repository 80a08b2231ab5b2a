SELECT min(name) AS name, screen_name, count(*) AS mention_count
FROM {{tweet_mentions}}
GROUP BY screen_name
ORDER BY mention_count DESC
