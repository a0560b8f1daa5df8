SELECT export_id, row_num, conversation_uid, sender_email, conversation_datetime,
    max(conversation_datetime) OVER (PARTITION BY export_id, conversation_uid ORDER BY row_num)
        AS latest_earlier_time,
    date_diff('microsecond', conversation_datetime, latest_earlier_time) / 1e6 AS seconds_behind
FROM ${distinct_conversation_messages}
QUALIFY seconds_behind > 0
