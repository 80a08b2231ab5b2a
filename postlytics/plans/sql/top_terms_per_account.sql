SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, term))::INTEGER AS rank,
    term, cnt, cnt / sum(cnt) OVER (PARTITION BY user_id) AS share
FROM (SELECT user_id, term, count(*) AS cnt FROM {{tweet_tokens}} GROUP BY user_id, term)
QUALIFY rank <= 20
