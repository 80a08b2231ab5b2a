WITH counters AS (
    SELECT measure, value FROM tweets UNPIVOT (value FOR measure IN (retweet_count, favorite_count))
), series AS (
    SELECT measure, list(value ORDER BY value) AS sorted, count(*) AS n FROM counters GROUP BY measure
), modes AS (
    SELECT measure, first(value ORDER BY times DESC, value) AS mode
    FROM (SELECT measure, value, count(*) AS times FROM counters GROUP BY measure, value)
    GROUP BY measure
)
SELECT measure, unnest(['COUNT', 'MEAN', 'MEDIAN', 'MODE', 'MIN', 'MAX']) AS stat,
    unnest([coalesce(n, 0), list_sum(sorted) // n, sorted[n // 2 + 1], mode, sorted[1], sorted[n]])::BIGINT
        AS value
FROM unnest(['retweet_count', 'favorite_count']) AS measures(measure)
LEFT JOIN series USING (measure)
LEFT JOIN modes USING (measure)
