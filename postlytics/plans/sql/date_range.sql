SELECT min(posted_at) AS start_date, max(posted_at) AS end_date
FROM {{displayed_tweets}}
