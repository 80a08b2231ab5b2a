SELECT year, id, just_text
FROM {{displayed_tweets}}
