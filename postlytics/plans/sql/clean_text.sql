SELECT id, tokens, if(tokens IS NULL, NULL, coalesce(array_to_string(tokens, ' '), '')) AS text_no_sw
FROM (
    SELECT id,
        [piece FOR piece IN string_split(lower(just_text), ' ') IF piece <> '' AND piece NOT IN listed]
            AS tokens
    FROM (SELECT *, (SELECT coalesce(list(stopword), []) FROM stopwords) AS listed FROM {{displayed_tweets}})
)
