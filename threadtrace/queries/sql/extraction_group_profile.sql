SELECT extraction_group_id,
    count(DISTINCT export_id) AS export_count,
    count(*) AS block_count,
    count(DISTINCT conversation_id) AS conversation_id_count,
    sum(message_count)::BIGINT AS message_count,
    min(conversation_datetime) AS first_time,
    max(conversation_datetime) AS last_time
FROM ${block_metadata}
WHERE conv_seq > 0
GROUP BY extraction_group_id
