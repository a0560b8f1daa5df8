SELECT * FROM stored_messages WHERE message_status = 'deleted'
