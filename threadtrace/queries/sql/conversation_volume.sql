SELECT export_id, conversation_uid, message_count, participant_count, has_deleted
FROM ${conversation_duration}
