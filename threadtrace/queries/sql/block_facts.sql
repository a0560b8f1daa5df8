SELECT export_id, conv_seq, extraction_group_id,
    extraction_group_id || '-' || conv_seq AS conversation_uid,
    arg_min(col2, file_offset) FILTER (col1 = 'Conversation Identifier:') AS conversation_id,
    arg_min(col2, file_offset) FILTER (col1 = 'Platform Call ID:') AS platform_call_id,
    arg_min(col2, file_offset) FILTER (col1 = 'Date and time:') AS datetime_raw,
    min(file_offset) AS start_offset,
    min(file_offset) FILTER (kind = 'marker') AS marker_offset,
    min(file_offset) FILTER (col1 = 'Conversation Identifier:' AND col2 IS NOT NULL) AS id_offset,
    min(file_offset) FILTER (col1 = 'Platform Call ID:' AND col2 IS NOT NULL) AS call_offset,
    min(file_offset) FILTER (col1 = 'Date and time:' AND col2 IS NOT NULL) AS date_offset,
    count(*) FILTER (kind = 'message') AS message_count
FROM ${classified_records}
GROUP BY export_id, conv_seq, extraction_group_id
