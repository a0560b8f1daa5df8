SELECT export_id, row_num, message_text, message_len FROM ${transform_export}
