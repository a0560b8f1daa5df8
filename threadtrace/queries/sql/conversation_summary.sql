SELECT export_id, conv_seq, extraction_group_id, conversation_uid, conversation_id,
    platform_call_id, conversation_datetime,
    count(*) AS message_count,
    list_sort(list(DISTINCT sender_email)) AS participants,
    count(*) FILTER (message_status = 'deleted') AS deleted_count,
    bool_or(message_status = 'deleted') AS has_deleted_messages
FROM ${transform_export}
GROUP BY ALL
