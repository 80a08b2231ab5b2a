SELECT measure, tile::INTEGER AS tile, tile / 4 AS pct, max(value) AS last_val
FROM (
    SELECT measure, value, ntile(4) OVER (PARTITION BY measure ORDER BY value) AS tile
    FROM tweets UNPIVOT (value FOR measure IN (retweet_count, favorite_count, created_at))
)
GROUP BY measure, tile
