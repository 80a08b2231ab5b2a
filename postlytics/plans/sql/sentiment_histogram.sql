WITH points AS (SELECT sentiment AS x FROM {{scored_tweets}} WHERE sentiment IS NOT NULL),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS a, max(x) + if(min(x) = max(x), 0.5, 0) AS b
    FROM points
    HAVING count(*) > 0
), bins AS (
    SELECT bin, a + bin * ((b - a) / 10) AS lo, if(bin = 9, b, a + (bin + 1) * ((b - a) / 10)) AS hi
    FROM (SELECT a, b, unnest(range(10))::INTEGER AS bin FROM span)
)
SELECT bin, lo, hi, count(x) AS cnt
FROM bins LEFT JOIN points ON x >= lo AND (x < hi OR bin = 9)
GROUP BY bin, lo, hi
