WITH RECURSIVE edges AS (SELECT DISTINCT source, screen_name AS target FROM {{tweet_mentions}}),
mutual AS (SELECT source, target FROM edges INTERSECT SELECT target, source FROM edges),
reach(screen_name, reached) AS (
    SELECT DISTINCT screen_name, screen_name FROM tweets
    UNION
    SELECT screen_name, target FROM reach JOIN mutual ON source = reached
)
SELECT screen_name, min(reached) AS group_handle, count(*) AS group_size
FROM reach
GROUP BY screen_name
