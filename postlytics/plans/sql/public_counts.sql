SELECT target AS screen_name, count(*) AS public_count
FROM {{public_tweets}}
GROUP BY target
HAVING count(*) > 5
ORDER BY public_count DESC
