SELECT source AS screen_name, count(*) AS retweet_count
FROM {{retweets}}
GROUP BY source
HAVING count(*) > 5
ORDER BY retweet_count DESC
