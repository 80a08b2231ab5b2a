WITH volume AS {{posting_volume}},
series AS (SELECT grain, list(cnt ORDER BY cnt) AS sorted, count(*) AS n FROM volume GROUP BY grain),
modes AS (
    SELECT grain, first(cnt ORDER BY times DESC, cnt) AS mode
    FROM (SELECT grain, cnt, count(*) AS times FROM volume GROUP BY grain, cnt)
    GROUP BY grain
)
SELECT grain, unnest(['COUNT', 'MEAN', 'MEDIAN', 'MODE', 'MIN', 'MAX']) AS stat,
    unnest([n, list_sum(sorted) // n, sorted[n // 2 + 1], mode, sorted[1], sorted[n]])::BIGINT AS value
FROM series JOIN modes USING (grain)
UNION ALL
SELECT grain, 'Q' || tile, max(cnt)
FROM (SELECT grain, cnt, ntile(4) OVER (PARTITION BY grain ORDER BY cnt) AS tile FROM volume)
GROUP BY grain, tile
