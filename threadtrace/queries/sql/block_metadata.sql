SELECT b.export_id, conv_seq, extraction_group_id, conversation_id,
    regexp_full_match(
        coalesce(conversation_id, ''), '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}\n?'
    ) AS conversation_id_is_uuid,
    platform_call_id, b.datetime_raw, parsed_datetime AS conversation_datetime, message_count
FROM ${block_facts} b
LEFT JOIN ${parse_export_dates} d ON d.export_id = b.export_id AND d.file_offset = b.date_offset
