WITH checked AS (
    SELECT export_id, row_num,
        count(*) OVER (PARTITION BY export_id, row_num) > 1 AS repeated,
        message_len != length(coalesce(message_text, '')) AS length,
        message_status != if(message_text = '[Deleted Message]', 'deleted', 'normal') AS status,
        has_deleted_in_conversation
            != bool_or(message_status = 'deleted') OVER (PARTITION BY export_id, conv_seq)
            AS deleted_flag,
        conversation_id_is_uuid != regexp_full_match(
            coalesce(conversation_id, ''), '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}\n?'
        ) AS uuid_flag,
        conversation_uid IS DISTINCT FROM extraction_group_id || '-' || conv_seq AS uid,
        conversation_block_id != conv_seq AS block_id
    FROM stored_messages
)
SELECT DISTINCT export_id, row_num, problem
FROM checked
UNPIVOT (found FOR problem IN (repeated, length, status, deleted_flag, uuid_flag, uid, block_id))
WHERE found
