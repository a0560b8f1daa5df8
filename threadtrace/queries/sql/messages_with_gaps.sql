SELECT *,
    CASE WHEN conversation_uid IS NOT NULL THEN
        lag(conversation_datetime) OVER (
            PARTITION BY export_id, conversation_uid
            ORDER BY conversation_datetime NULLS LAST, message_sequence NULLS LAST, row_num
        )
    END AS prev_message_time,
    date_diff('microsecond', prev_message_time, conversation_datetime) / 1e6 AS time_gap_seconds
FROM stored_messages
