SELECT DISTINCT id, user_id, screen_name, posted_at AS created_at, text AS full_text, just_text
FROM {{displayed_tweets}}
