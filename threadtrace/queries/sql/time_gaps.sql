SELECT export_id, conversation_uid, conversation_datetime, message_sequence, row_num,
    prev_message_time, time_gap_seconds
FROM ${messages_with_gaps}
