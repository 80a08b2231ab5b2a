WITH points AS (SELECT year, sentiment AS x FROM {{scored_tweets}} WHERE sentiment IS NOT NULL),
span AS (
    SELECT year, min(x) - if(min(x) = max(x), 0.5, 0) AS a, max(x) + if(min(x) = max(x), 0.5, 0) AS b
    FROM points
    GROUP BY year
), bins AS (
    SELECT year, bin, a + bin * ((b - a) / 10) AS lo, if(bin = 9, b, a + (bin + 1) * ((b - a) / 10)) AS hi
    FROM (SELECT year, a, b, unnest(range(10))::INTEGER AS bin FROM span)
)
SELECT year, bin, lo, hi, count(*) FILTER (x >= lo AND (x < hi OR bin = 9)) AS cnt
FROM bins JOIN points USING (year)
GROUP BY year, bin, lo, hi
