SELECT id, screen_name, posted_at AS created_at, just_text, sentiment,
    rank() OVER (ORDER BY sentiment) AS rank
FROM {{scored_tweets}}
WHERE sentiment < 0
ORDER BY rank
