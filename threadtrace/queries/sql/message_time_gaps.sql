SELECT export_id, conversation_uid, sender_email, conversation_datetime, message_sequence,
    time_gap_seconds, message_status
FROM ${messages_with_gaps}
