SELECT date_trunc('hour', conversation_datetime) AS hour,
    count(*) AS message_count,
    count(*) FILTER (message_status = 'deleted') AS deleted_count
FROM stored_messages
WHERE conversation_datetime IS NOT NULL
GROUP BY ALL
