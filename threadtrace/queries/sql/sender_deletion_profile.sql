SELECT sender_email,
    count(*) AS total_messages,
    count(*) FILTER (message_status = 'deleted') AS deleted_count,
    deleted_count / count(*) AS deleted_share,
    min(conversation_datetime) FILTER (message_status = 'deleted') AS first_deleted,
    max(conversation_datetime) FILTER (message_status = 'deleted') AS last_deleted,
    count(DISTINCT (export_id, conversation_uid)) FILTER (deleted_message_count > 0)
        AS affected_conversations
FROM stored_messages
LEFT JOIN ${conversations_with_deleted_messages} USING (export_id, conversation_uid)
WHERE sender_email IS NOT NULL
GROUP BY sender_email
