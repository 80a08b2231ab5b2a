SELECT id, word, count(*) AS cnt
FROM (SELECT id, unnest(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\pZ]+')) AS word FROM tweets)
GROUP BY id, word
