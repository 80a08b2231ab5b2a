WITH counts AS (SELECT year, term, count(*) AS cnt FROM {{tweet_tokens}} GROUP BY year, term),
compared AS (
    SELECT counts.year, counts.term, counts.cnt, coalesce(earlier.cnt, 0) AS prev_cnt,
        counts.cnt / (coalesce(earlier.cnt, 0) + 1) AS growth
    FROM counts
    LEFT JOIN counts AS earlier ON earlier.year = counts.year - 1 AND earlier.term = counts.term
    WHERE counts.cnt > 5 AND counts.year - 1 IN (SELECT year FROM counts)
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY growth DESC, term))::INTEGER AS rank,
    term, cnt, prev_cnt, growth
FROM compared
QUALIFY rank <= 20
