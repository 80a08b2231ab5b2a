-- One copy of each post's latest fetch.
SELECT * EXCLUDE (fetched_at)
FROM tweet_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
