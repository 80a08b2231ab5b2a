SELECT id, screen_name, posted_at AS created_at, favorite_count, favorited, retweet_count,
    text AS full_text, text_start, text_stop, just_text
FROM {{displayed_tweets}}
