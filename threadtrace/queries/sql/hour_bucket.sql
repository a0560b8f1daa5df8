SELECT export_id, row_num, conversation_datetime, date_trunc('hour', conversation_datetime) AS hour
FROM stored_messages
