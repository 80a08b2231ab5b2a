SELECT term, count(*) AS cnt
FROM {{tweet_tokens}}
GROUP BY term
