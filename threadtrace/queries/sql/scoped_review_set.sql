WITH covered AS (SELECT DISTINCT export_id, row_num, true AS is_held FROM ${held_messages})
SELECT export_id, row_num, matter_id, conversation_uid, conversation_datetime, sender_email,
    message_text, message_status, is_held IS NOT NULL AS is_covered
FROM ${distinct_conversation_messages}
LEFT JOIN covered USING (export_id, row_num)
LEFT JOIN export_register USING (export_id)
QUALIFY bool_or(is_held) OVER (PARTITION BY export_id, conversation_uid)
