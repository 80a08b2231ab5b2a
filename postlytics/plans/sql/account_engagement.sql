WITH series AS (
    SELECT user_id, count(*) AS tweet_count, count(retweet_count) AS counted,
        list(retweet_count ORDER BY retweet_count) FILTER (retweet_count IS NOT NULL) AS sorted
    FROM tweets
    GROUP BY user_id
), modes AS (
    SELECT user_id, first(retweet_count ORDER BY times DESC, retweet_count) AS mode_retweets
    FROM (SELECT user_id, retweet_count, count(*) AS times FROM tweets GROUP BY user_id, retweet_count)
    WHERE retweet_count IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, tweet_count, counted, (list_sum(sorted) // counted)::BIGINT AS mean_retweets,
    sorted[counted // 2 + 1] AS median_retweets, mode_retweets,
    sorted[1] AS min_retweets, sorted[counted] AS max_retweets
FROM series LEFT JOIN modes USING (user_id)
