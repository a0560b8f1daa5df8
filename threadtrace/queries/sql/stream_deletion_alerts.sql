SELECT export_id, row_num, conversation_uid, sender_email, conversation_datetime,
    count(DISTINCT hold_id) AS hold_count,
    min(hold_id) AS first_hold_id
FROM ${held_messages}
WHERE message_status = 'deleted'
GROUP BY ALL
