-- Every row of tweets with its display text and its UTC time.
WITH bounds AS (
    SELECT *, display_text_range[1] AS text_start, display_text_range[2] AS text_stop
    FROM tweets
), clipped AS (
    SELECT *,
        if(text_start < 0, greatest(text_start + length(text), 0), least(text_start, length(text))) AS low,
        if(text_stop < 0, greatest(text_stop + length(text), 0), least(text_stop, length(text))) AS high
    FROM bounds
)
SELECT * EXCLUDE (low, high),
    make_timestamp(created_at * 1000000) AS posted_at,
    year(make_timestamp(created_at * 1000000))::INTEGER AS year,
    CASE WHEN text_start IS NOT NULL AND text_stop IS NOT NULL
        THEN substr(text, low + 1, greatest(high - low, 0))
    END AS just_text
FROM clipped
