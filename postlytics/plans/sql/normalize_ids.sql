SELECT id,
    in_reply_to_status_id,
    if(in_reply_to_status_id_str IN ('', 'null', 'None', 'nan'), NULL, in_reply_to_status_id_str)
        AS in_reply_to_status_id_str,
    in_reply_to_user_id,
    if(in_reply_to_user_id_str IN ('', 'null', 'None', 'nan'), NULL, in_reply_to_user_id_str)
        AS in_reply_to_user_id_str,
    quoted_status_id,
    if(quoted_status_id_str IN ('', 'null', 'None', 'nan'), NULL, quoted_status_id_str)
        AS quoted_status_id_str
FROM tweets
