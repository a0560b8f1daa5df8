SELECT export_id, conversation_uid,
    count(*) AS total_messages,
    count(*) FILTER (message_status = 'deleted') AS deleted_count,
    count(DISTINCT sender_email) AS participant_count,
    min(conversation_datetime) AS conversation_start,
    max(conversation_datetime) AS conversation_end
FROM ${distinct_conversation_messages}
GROUP BY ALL
