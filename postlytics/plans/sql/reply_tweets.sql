SELECT id, screen_name, text AS full_text,
    [word FOR word IN regexp_split_to_array(text, '[\t-\r\x1c-\x1f\x85\pZ]+') IF starts_with(word, '@')]
        AS handles
FROM tweets
WHERE starts_with(text, '@')
