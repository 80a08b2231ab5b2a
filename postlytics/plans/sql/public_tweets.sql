SELECT id, screen_name, text AS full_text, regexp_extract(text, '^\.@([^ ]*)', 1) AS target
FROM tweets
WHERE starts_with(text, '.@')
