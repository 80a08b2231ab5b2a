WITH latest AS {{latest_fetches}}
SELECT id, user_id, screen_name, created_at, text, retweet_count, favorite_count, action
FROM (
    SELECT *, if(id IN (SELECT id FROM tweets), 'updated', 'inserted') AS action FROM latest
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM tweets ANTI JOIN latest USING (id)
)
