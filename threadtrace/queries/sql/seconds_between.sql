SELECT export_id, conversation_uid, conversation_start, conversation_end,
    conversation_duration_seconds
FROM ${conversation_duration}
