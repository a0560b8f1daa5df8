SELECT DISTINCT * FROM stored_messages WHERE conversation_uid IS NOT NULL
