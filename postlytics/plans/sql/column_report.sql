WITH counts AS (
    SELECT 'tweet_user' AS table_name, column_name, value, 5 AS threshold
    FROM tweet_user UNPIVOT (
        value FOR column_name IN (tweet_count, retweet_count, public_count, mention_count, replies_received)
    )
    UNION ALL
    SELECT 'tweet_updates', column_name, value, 10
    FROM tweet_updates UNPIVOT (value FOR column_name IN (retweet_count, favorite_count))
), requested AS (
    SELECT 'tweet_user' AS table_name,
        unnest(['tweet_count', 'retweet_count', 'public_count', 'mention_count', 'replies_received'])
            AS column_name
    UNION ALL
    SELECT 'tweet_updates', unnest(['retweet_count', 'favorite_count'])
), series AS (
    SELECT table_name, column_name, list(value ORDER BY value) AS sorted, count(*) AS n
    FROM counts
    GROUP BY ALL
), recurring AS (
    SELECT table_name, column_name, value, threshold, count(*) AS times FROM counts GROUP BY ALL
), modes AS (
    SELECT table_name, column_name, first(value ORDER BY times DESC, value) AS mode
    FROM recurring
    GROUP BY ALL
), stats AS (
    SELECT table_name, column_name, unnest(['COUNT', 'MEAN', 'MEDIAN', 'MODE', 'MIN', 'MAX']) AS stat,
        unnest([coalesce(n, 0), list_sum(sorted) // n, sorted[n // 2 + 1], mode, sorted[1], sorted[n]])
            AS value
    FROM requested
    LEFT JOIN series USING (table_name, column_name)
    LEFT JOIN modes USING (table_name, column_name)
), tiled AS (
    SELECT *, ntile(4) OVER (PARTITION BY table_name, column_name ORDER BY value) AS tile FROM counts
)
SELECT table_name, column_name, stat, value::BIGINT AS value, NULL::BIGINT AS cnt
FROM stats
WHERE value IS NOT NULL
UNION ALL
SELECT table_name, column_name, 'Q' || tile, max(value), NULL FROM tiled GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'FREQUENT', value, times FROM recurring WHERE times > threshold
