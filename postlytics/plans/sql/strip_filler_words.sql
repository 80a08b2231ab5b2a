SELECT id,
    lower(just_text).replace(' a ', ' ').replace(' is ', ' ').replace(' it ', ' ').replace(' an ', ' ')
        AS stripped
FROM {{displayed_tweets}}
