SELECT export_id,
    count(*) AS conversation_count,
    count(*) FILTER (conversation_id_is_uuid) AS uuid_count,
    count(conversation_id) - uuid_count AS nonstandard_id_count,
    count(*) - count(conversation_id) AS missing_id_count,
    count(*) - count(platform_call_id) AS missing_call_id_count,
    count(*) - count(datetime_raw) AS missing_date_count,
    count(datetime_raw) - count(conversation_datetime) AS unreadable_date_count
FROM ${block_metadata}
WHERE message_count > 0
GROUP BY export_id
