SELECT export_id, conversation_uid,
    count(*) FILTER (message_status = 'deleted') AS deleted_message_count,
    count(*) AS total_messages,
    deleted_message_count / total_messages AS deleted_share
FROM stored_messages
WHERE conversation_uid IS NOT NULL
GROUP BY export_id, conversation_uid
HAVING deleted_message_count > 0
