SELECT id, pos, name, screen_name
FROM {{tweet_mentions}}
