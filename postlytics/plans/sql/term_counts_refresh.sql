-- A full recount of the merged table, set beside the count of the original one.
WITH latest AS {{latest_fetches}},
merged AS (SELECT * FROM latest UNION ALL BY NAME SELECT * FROM tweets ANTI JOIN latest USING (id)),
occurrences AS (
    SELECT year, term, 1 AS earlier, 0 AS later FROM {{tweet_tokens}}
    UNION ALL
    (WITH tweets AS (SELECT * FROM merged) SELECT year, term, 0, 1 FROM {{tweet_tokens}})
)
SELECT year, term, sum(later)::BIGINT AS cnt, sum(later - earlier)::BIGINT AS delta
FROM occurrences
GROUP BY year, term
