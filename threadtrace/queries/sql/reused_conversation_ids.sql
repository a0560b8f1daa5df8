SELECT conversation_id,
    count(DISTINCT (export_id, conversation_uid)) AS conversation_count,
    count(DISTINCT export_id) AS export_count,
    count(DISTINCT platform_call_id) AS call_id_count,
    min(conversation_datetime) AS first_time,
    max(conversation_datetime) AS last_time
FROM stored_messages
WHERE conversation_uid IS NOT NULL AND conversation_id IS NOT NULL
GROUP BY ALL
HAVING conversation_count >= 2
