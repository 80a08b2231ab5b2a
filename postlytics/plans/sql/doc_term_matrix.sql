SELECT id, term, count(*) AS cnt
FROM (SELECT id, unnest(regexp_extract_all(term, '[\pL\pN_]{2,}')) AS term FROM {{tweet_tokens}})
GROUP BY id, term
