SELECT DISTINCT export_id, conversation_uid, sender_email,
    bool_or(message_status = 'deleted') OVER conversation AS has_deletion,
    min(conversation_datetime) OVER conversation AS started_at
FROM stored_messages
WHERE conversation_uid IS NOT NULL
WINDOW conversation AS (PARTITION BY export_id, conversation_uid)
QUALIFY sender_email IS NOT NULL
