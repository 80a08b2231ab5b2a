WITH RECURSIVE adoptions AS (
    SELECT lower(tag) AS tag, user_id, min(created_at) AS adopted_at
    FROM (SELECT user_id, created_at, unnest(entities.hashtags) AS tag FROM tweets)
    WHERE tag IS NOT NULL
    GROUP BY ALL
), contacts AS (
    SELECT user_id, mention.id AS other, min(created_at) AS known_since
    FROM (SELECT user_id, created_at, unnest(entities.user_mentions) AS mention FROM tweets)
    GROUP BY ALL
), sources AS (
    SELECT own.tag, own.user_id, first(other ORDER BY theirs.adopted_at DESC, other) AS source_user_id
    FROM adoptions own
    JOIN contacts ON contacts.user_id = own.user_id AND known_since <= own.adopted_at
    JOIN adoptions theirs ON theirs.user_id = other AND theirs.tag = own.tag
    WHERE theirs.adopted_at < own.adopted_at
    GROUP BY own.tag, own.user_id
), chains(tag, user_id, ancestor, steps) AS (
    SELECT tag, user_id, user_id, 0 FROM adoptions
    UNION ALL
    SELECT chains.tag, chains.user_id, source_user_id, steps + 1
    FROM chains JOIN sources ON sources.tag = chains.tag AND sources.user_id = ancestor
), origins AS (
    SELECT tag, user_id, arg_max(ancestor, steps) AS origin_user_id, max(steps) AS depth FROM chains GROUP BY ALL
), reach AS (
    SELECT tag, ancestor AS user_id, count(*) - 1 AS reached FROM chains GROUP BY tag, ancestor
)
SELECT tag, user_id, make_timestamp(adopted_at * 1000000) AS adopted_at, source_user_id, origin_user_id,
    depth, reached
FROM adoptions
LEFT JOIN sources USING (tag, user_id)
JOIN origins USING (tag, user_id)
JOIN reach USING (tag, user_id)
