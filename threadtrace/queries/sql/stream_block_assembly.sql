SELECT export_id, start_offset, s.extraction_group_id, s.conversation_id, conversation_datetime,
    s.message_count, len(participants) AS participant_count, deleted_count
FROM ${conversation_summary} s
JOIN ${block_facts} USING (export_id, conv_seq)
