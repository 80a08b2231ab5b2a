WITH authors AS {{tweets_per_user}},
reposted AS {{retweet_source_counts}},
addressed AS {{public_counts}},
mentioned AS {{mention_counts}},
answered AS {{replies_received}}
SELECT screen_name, name, tweet_count, retweet_count, public_count, mention_count, replies_received
FROM authors
LEFT JOIN reposted USING (screen_name)
LEFT JOIN addressed USING (screen_name)
LEFT JOIN mentioned USING (screen_name)
LEFT JOIN answered USING (screen_name)
UNION ALL BY NAME SELECT retweet_count FROM reposted ANTI JOIN authors USING (screen_name)
UNION ALL BY NAME SELECT public_count FROM addressed ANTI JOIN authors USING (screen_name)
UNION ALL BY NAME SELECT name, mention_count FROM mentioned ANTI JOIN authors USING (screen_name)
UNION ALL BY NAME SELECT replies_received FROM answered ANTI JOIN authors USING (screen_name)
