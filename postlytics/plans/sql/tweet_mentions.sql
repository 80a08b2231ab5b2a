-- One row per entry of a post's list of mentions.
SELECT id, user_id, screen_name AS source, created_at, pos::INTEGER AS pos,
    mention.name AS name, mention.screen_name AS screen_name
FROM (
    SELECT *, unnest(entities.user_mentions) AS mention,
        generate_subscripts(entities.user_mentions, 1) - 1 AS pos
    FROM tweets
)
