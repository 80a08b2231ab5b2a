-- One row per occurrence of a token in a display text.
SELECT *
FROM (
    SELECT id, user_id, posted_at, year, unnest(string_split(lower(just_text), ' ')) AS term
    FROM {{displayed_tweets}}
)
WHERE term <> '' AND term NOT IN (SELECT stopword FROM stopwords)
