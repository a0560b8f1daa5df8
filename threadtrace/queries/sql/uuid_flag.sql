SELECT export_id, row_num, conversation_id, conversation_id_is_uuid FROM ${transform_export}
