SELECT id,
    [mention.id FOR mention IN entities.user_mentions] AS mention_ids,
    [mention.name FOR mention IN entities.user_mentions] AS names,
    [mention.screen_name FOR mention IN entities.user_mentions] AS screen_names
FROM tweets
WHERE len(entities.user_mentions) > 0
