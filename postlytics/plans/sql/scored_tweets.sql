-- Every row of tweets with its sentiment. Hits are summed as exact decimals.
WITH posts AS {{displayed_tweets}},
texts AS (
    SELECT just_text, row_number() OVER (ORDER BY just_text) AS text_id,
        regexp_extract_all(lower(just_text), '[\p{L}'']+|!') AS tokens
    FROM (SELECT DISTINCT just_text FROM posts WHERE just_text IS NOT NULL)
), words AS (
    SELECT text_id, pos, token, polarity, coalesce(intensity, 1) AS intensity,
        token IN ('no', 'not', 'never') OR token LIKE '%n''t' AS negation
    FROM (SELECT text_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM texts)
    LEFT JOIN sentiment_lexicon ON word = token
), hits AS (
    SELECT text_id,
        polarity::DECIMAL(20, 2)
        * coalesce(lag(intensity) OVER in_text, 1)
        * if(lag(negation) OVER in_text
             OR lag(intensity) OVER in_text <> 1 AND lag(negation, 2) OVER in_text, -0.5, 1.0)
        * if(lead(token) OVER in_text = '!', 1.25, 1.00) AS hit
    FROM words
    WINDOW in_text AS (PARTITION BY text_id ORDER BY pos)
    QUALIFY polarity <> 0
), means AS (
    SELECT text_id,
        (sum(greatest(-1, least(1, hit))) * 10000000)::BIGINT / (count(*) * 10000000) AS mean
    FROM hits
    GROUP BY text_id
)
SELECT posts.*, if(posts.just_text IS NULL, NULL, coalesce(mean, 0)) AS sentiment
FROM posts
LEFT JOIN texts USING (just_text)
LEFT JOIN means USING (text_id)
