SELECT export_id, conversation_uid,
    1 + lag(message_sequence, 1, 0)
        OVER (PARTITION BY export_id, conversation_uid ORDER BY message_sequence) AS first_missing,
    message_sequence - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count
FROM stored_messages
WHERE conversation_uid IS NOT NULL AND message_sequence >= 1
QUALIFY missing_count > 0
