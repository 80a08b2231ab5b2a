WITH volumes AS (
    SELECT year, count(*) AS posts FROM {{yearly_text_store}} GROUP BY year
), clouds AS (
    SELECT year, list(term ORDER BY rank) AS terms, list(cnt ORDER BY rank) AS counts
    FROM {{word_cloud_terms_by_year}}
    GROUP BY year
), histograms AS (
    SELECT year, min(lo) AS sentiment_lo, max(hi) AS sentiment_hi, list(cnt ORDER BY bin) AS bins
    FROM {{sentiment_histogram_by_year}}
    GROUP BY year
)
SELECT year, coalesce(posts, 0) AS tweet_count, coalesce(terms, []) AS cloud_terms,
    coalesce(counts, []) AS cloud_counts, sentiment_lo, sentiment_hi, coalesce(bins, []) AS sentiment_counts
FROM (SELECT range::INTEGER AS year FROM range(2008, 2018))
LEFT JOIN volumes USING (year)
LEFT JOIN clouds USING (year)
LEFT JOIN histograms USING (year)
