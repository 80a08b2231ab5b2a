SELECT year, (row_number() OVER (PARTITION BY year ORDER BY cnt DESC, term))::INTEGER AS rank, term, cnt,
    cnt / max(cnt) OVER (PARTITION BY year) AS weight
FROM (SELECT year, term, count(*) AS cnt FROM {{tweet_tokens}} GROUP BY year, term)
QUALIFY rank <= 200
