SELECT export_id, row_num, sender_email, conversation_uid, conversation_datetime,
    row_number() OVER own AS position,
    date_diff('microsecond', lag(conversation_datetime) OVER own, conversation_datetime) / 1e6
        AS silence_seconds,
    lag(export_id) OVER own != export_id OR lag(conversation_uid) OVER own != conversation_uid
        AS switched_conversation
FROM ${distinct_conversation_messages}
WHERE sender_email IS NOT NULL AND conversation_datetime IS NOT NULL
WINDOW own AS (PARTITION BY sender_email ORDER BY conversation_datetime, export_id, row_num)
