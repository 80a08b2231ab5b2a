WITH fresh AS {{account_profile_merged}},
named AS (SELECT * FROM tweet_user WHERE screen_name <> 'null')
SELECT *, if(screen_name IN (SELECT screen_name FROM named), 'updated', 'inserted') AS action FROM fresh
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM named ANTI JOIN fresh USING (screen_name)
