SELECT id, sentiment
FROM {{scored_tweets}}
