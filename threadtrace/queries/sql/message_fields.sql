SELECT export_id, row_num, sender_email, message_text FROM ${transform_export}
