SELECT id, screen_name, posted_at AS created_at, just_text, sentiment
FROM {{scored_tweets}}
ORDER BY id, screen_name, posted_at, just_text NULLS FIRST
LIMIT 5
