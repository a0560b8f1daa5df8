SELECT export_id, row_num, extraction_group_id, conv_seq, conversation_uid FROM ${transform_export}
