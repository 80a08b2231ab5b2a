SELECT id,
    CASE
        WHEN text IS NULL THEN 'no_text'
        WHEN text_start IS NULL OR text_stop IS NULL OR len(display_text_range) <> 2 THEN 'malformed_range'
        WHEN NOT (0 <= text_start AND text_start <= text_stop AND text_stop <= length(text))
            THEN 'range_outside_text'
        WHEN (retweet_count >= 0 AND favorite_count >= 0) IS NOT TRUE THEN 'bad_counter'
        WHEN len([1 FOR mention IN entities.user_mentions IF mention.screen_name IS NULL]) > 0
            THEN 'bad_mention'
        ELSE 'ok'
    END AS status
FROM {{displayed_tweets}}
