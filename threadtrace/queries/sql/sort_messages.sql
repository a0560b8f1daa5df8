SELECT
    row_number() OVER (
        ORDER BY export_id, conversation_uid NULLS LAST, conversation_datetime NULLS LAST,
            message_sequence NULLS LAST, row_num
    ) AS position,
    export_id, conversation_uid, conversation_datetime, message_sequence, row_num
FROM stored_messages
