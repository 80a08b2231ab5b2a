SELECT in_reply_to_screen_name AS screen_name, count(*) AS replies_received
FROM tweets
WHERE in_reply_to_screen_name <> 'null'
GROUP BY in_reply_to_screen_name
ORDER BY replies_received DESC
