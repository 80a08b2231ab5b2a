WITH reposts AS (
    SELECT row_number() OVER () AS number, id, created_at,
        regexp_extract(text, '^RT @([^ ]*?)(: | |$)', 1) AS source,
        regexp_replace(text, '^RT @([^ ]*?)(: | |$)', '') AS body
    FROM tweets
    WHERE starts_with(text, 'RT @')
), originals AS (
    SELECT * FROM {{displayed_tweets}} WHERE NOT starts_with(text, 'RT @')
)
SELECT r.id, r.source, o.id AS origin_id, r.created_at - o.created_at AS delay_seconds
FROM reposts r
LEFT JOIN originals o
    ON o.screen_name = r.source AND o.created_at <= r.created_at AND r.body NOT IN ('', '…')
    AND (r.body IN (o.text, o.just_text) OR ends_with(r.body, '…') AND starts_with(o.text, r.body[:-2]))
QUALIFY row_number() OVER (PARTITION BY r.number ORDER BY o.created_at DESC, o.id DESC) = 1
