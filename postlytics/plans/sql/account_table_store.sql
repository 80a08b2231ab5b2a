SELECT *
FROM {{account_profile}}
WHERE screen_name <> 'null'
ORDER BY retweet_count DESC NULLS LAST
