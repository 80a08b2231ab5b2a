SELECT DISTINCT reply.id AS reply_id, reply.user_id AS reply_user_id,
    parent.id AS parent_id, parent.user_id AS parent_user_id,
    reply.created_at - parent.created_at AS delay_seconds
FROM tweets AS reply JOIN tweets AS parent ON parent.id = reply.in_reply_to_status_id
WHERE reply.created_at - parent.created_at BETWEEN 0 AND 86400
