SELECT * REPLACE (
    nullif(extraction_group_id, '') AS extraction_group_id,
    nullif(conversation_uid, '') AS conversation_uid,
    nullif(conversation_id, '') AS conversation_id,
    nullif(platform_call_id, '') AS platform_call_id,
    nullif(sender_email, '') AS sender_email,
    nullif(message_text, '') AS message_text,
    nullif(message_status, '') AS message_status
)
FROM stored_messages
