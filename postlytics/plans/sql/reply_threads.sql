WITH RECURSIVE posts AS (
    SELECT id, min(if(in_reply_to_status_id < id AND collected, in_reply_to_status_id, NULL)) AS parent
    FROM (SELECT *, in_reply_to_status_id IN (SELECT id FROM tweets) AS collected FROM tweets)
    GROUP BY id
), threads(id, root_id, depth) AS (
    SELECT id, id, 0 FROM posts WHERE parent IS NULL
    UNION ALL
    SELECT posts.id, root_id, depth + 1 FROM threads JOIN posts ON parent = threads.id
)
SELECT id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS thread_size
FROM threads
