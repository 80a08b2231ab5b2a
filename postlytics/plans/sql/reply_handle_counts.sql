SELECT who, count(*) AS cnt
FROM (SELECT unnest(handles) AS who FROM {{reply_tweets}})
GROUP BY who
HAVING count(*) > 5
ORDER BY cnt DESC
