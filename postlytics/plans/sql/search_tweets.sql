WITH searches AS (
    SELECT unnest(['health care', 'Tax cuts for workers', '#Climate, energy', 'veterans']) AS search
), texts AS (
    SELECT DISTINCT id, NULL AS search, just_text FROM {{displayed_tweets}}
    UNION ALL
    SELECT NULL, search, search FROM searches
), counts AS (
    SELECT id, search, term, count(*) AS f
    FROM (
        SELECT id, search, unnest(regexp_extract_all(token, '[\pL\pN_]{2,}')) AS term
        FROM (SELECT id, search, unnest(string_split(lower(just_text), ' ')) AS token FROM texts)
        WHERE token NOT IN (SELECT stopword FROM stopwords)
    )
    GROUP BY ALL
), postings AS (
    SELECT id, term, f::DOUBLE AS f, sum(f) OVER (PARTITION BY id) AS length,
        count(*) OVER (PARTITION BY term) AS d
    FROM counts
    WHERE id IS NOT NULL
), totals AS (
    SELECT count(DISTINCT id) AS n, sum(f) / count(DISTINCT id) AS mean_length FROM postings
), authors AS (
    SELECT id, min(user_id) AS user_id FROM tweets GROUP BY id
)
SELECT search, id, user_id, count(*)::INTEGER AS matched,
    sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)) AS score
FROM (SELECT search, term FROM counts WHERE id IS NULL)
JOIN postings USING (term)
JOIN authors USING (id), totals
GROUP BY search, id, user_id
