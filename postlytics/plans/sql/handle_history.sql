SELECT user_id, screen_name, count(*) AS tweet_count,
    make_timestamp(min(created_at) * 1000000) AS first_at,
    make_timestamp(max(created_at) * 1000000) AS last_at,
    count(*) OVER (PARTITION BY user_id) AS handles_of_user,
    count(*) OVER (PARTITION BY screen_name) AS users_of_handle
FROM tweets
GROUP BY user_id, screen_name
