-- One row each time a post mentions, answers, reposts or publicly addresses a handle.
SELECT *
FROM (
    SELECT source, screen_name AS target, 'mention' AS kind, created_at FROM {{tweet_mentions}}
    UNION ALL
    SELECT screen_name, in_reply_to_screen_name, 'reply', created_at FROM tweets
    UNION ALL
    SELECT screen_name, regexp_extract(text, '^RT @([^ ]*?)(: | |$)', 1), 'retweet', created_at
    FROM tweets WHERE starts_with(text, 'RT @')
    UNION ALL
    SELECT screen_name, regexp_extract(text, '^\.@([^ ]*)', 1), 'public', created_at
    FROM tweets WHERE starts_with(text, '.@')
)
WHERE target <> 'null'
