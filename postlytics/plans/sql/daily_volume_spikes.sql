WITH days AS (
    SELECT day, cnt, coalesce(sum(cnt) OVER four_weeks, 0)::BIGINT AS prior_cnt
    FROM (SELECT posted_at::DATE AS day, count(*) AS cnt FROM {{displayed_tweets}} GROUP BY day)
    WINDOW four_weeks AS (ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
), leaders AS (
    SELECT day, first(term ORDER BY uses DESC, term) AS top_term
    FROM (SELECT posted_at::DATE AS day, term, count(*) AS uses FROM {{tweet_tokens}} GROUP BY day, term)
    GROUP BY day
)
SELECT day, cnt, prior_cnt, top_term
FROM days LEFT JOIN leaders USING (day)
WHERE cnt > 5 AND 28 * cnt > 3 * prior_cnt
