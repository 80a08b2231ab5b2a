WITH labels AS (
    SELECT tweet_id AS id, first(value ORDER BY votes DESC, value) AS value
    FROM (
        SELECT tweet_id, list_position(['negative', 'neutral', 'positive'], label) - 2 AS value, count(*) AS votes
        FROM tweet_ratings
        GROUP BY ALL
    )
    WHERE value IS NOT NULL AND tweet_id IN (SELECT id FROM tweets)
    GROUP BY tweet_id
), totals AS (
    SELECT count(*)::HUGEINT AS n, sum(value) AS total FROM labels
), words AS (
    SELECT DISTINCT id, unnest(regexp_extract_all(lower(just_text), '[\p{L}'']+|!')) AS word
    FROM {{displayed_tweets}}
), evidence AS (
    -- A word's mean value exceeds the overall one by surplus / (posts * n).
    SELECT word, n, count(*) AS posts, sum(value) * n - total * count(*) AS surplus
    FROM words JOIN labels USING (id), totals
    GROUP BY word, n, total
)
SELECT word, polarity::DOUBLE AS polarity, intensity::DOUBLE AS intensity, coalesce(posts, 0) AS posts,
    false AS added
FROM sentiment_lexicon LEFT JOIN evidence USING (word)
UNION ALL
SELECT word, sign(surplus) * least((200 * abs(surplus) + posts * n) // (2 * posts * n), 100) / 100, 1, posts, true
FROM evidence
WHERE surplus * surplus > 9 * posts * n * n
    AND word NOT IN ('!', 'no', 'not', 'never') AND word NOT LIKE '%n''t'
    AND word NOT IN (SELECT stopword FROM stopwords UNION SELECT word FROM sentiment_lexicon)
