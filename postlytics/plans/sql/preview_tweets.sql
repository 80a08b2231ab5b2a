SELECT id, screen_name, created_at, full_text, just_text
FROM {{prepare_tweets}}
ORDER BY id, screen_name, created_at, full_text NULLS FIRST, just_text NULLS FIRST
LIMIT 25
