SELECT id, entities.hashtags, entities.media, entities.symbols, entities.urls, entities.user_mentions
FROM tweets
