SELECT export_id, conversation_uid, count(*) AS deleted_message_count, count(*) AS total_messages
FROM stored_messages
WHERE conversation_uid IS NOT NULL AND message_status = 'deleted'
GROUP BY ALL
