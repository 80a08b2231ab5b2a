SELECT month, (row_number() OVER (PARTITION BY month ORDER BY cnt DESC, term))::INTEGER AS rank, term, cnt
FROM (
    SELECT strftime(posted_at, '%Y-%m') AS month, term, count(*) AS cnt
    FROM {{tweet_tokens}}
    GROUP BY month, term
)
QUALIFY rank <= 20
