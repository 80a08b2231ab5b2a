SELECT kind, value, count(*) AS cnt
FROM (
    SELECT 'hashtags' AS kind, unnest(entities.hashtags) AS value FROM tweets
    UNION ALL SELECT 'media', unnest(entities.media) FROM tweets
    UNION ALL SELECT 'symbols', unnest(entities.symbols) FROM tweets
    UNION ALL SELECT 'urls', unnest(entities.urls) FROM tweets
)
WHERE value IS NOT NULL
GROUP BY kind, value
HAVING count(*) > 10
