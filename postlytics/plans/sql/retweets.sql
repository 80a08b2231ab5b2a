SELECT id, screen_name, text AS full_text, regexp_extract(text, '^RT @([^ ]*?)(: | |$)', 1) AS source
FROM tweets
WHERE starts_with(text, 'RT @')
