SELECT export_id, row_num, conv_seq, conversation_block_id FROM ${transform_export}
