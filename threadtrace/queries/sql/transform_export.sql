SELECT export_id, b.extraction_group_id,
    b.extraction_group_id || '-' || conv_seq AS conversation_uid,
    conv_seq AS conversation_block_id,
    conversation_id, conversation_id_is_uuid, platform_call_id, conversation_datetime,
    col1 AS sender_email,
    coalesce(col2, '') AS message_text,
    length(message_text) AS message_len,
    if(message_text = '[Deleted Message]', 'deleted', 'normal') AS message_status,
    bool_or(message_status = 'deleted') OVER (PARTITION BY export_id, conv_seq)
        AS has_deleted_in_conversation,
    row_number() OVER (PARTITION BY export_id, conv_seq ORDER BY row_num) AS message_sequence,
    row_num, conv_seq
FROM ${classified_records} r
JOIN ${block_metadata} b USING (export_id, conv_seq)
WHERE kind = 'message'
