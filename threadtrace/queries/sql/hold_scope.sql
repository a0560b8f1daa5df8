SELECT hold_id,
    count(row_num) AS total_messages,
    count(*) FILTER (message_status = 'deleted') AS deleted_count,
    count(DISTINCT (export_id, conversation_uid)) FILTER (conversation_uid IS NOT NULL)
        AS conversation_count,
    min(conversation_datetime) AS first_time,
    max(conversation_datetime) AS last_time
FROM legal_holds
LEFT JOIN ${held_messages} USING (hold_id)
GROUP BY hold_id
