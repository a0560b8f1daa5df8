SELECT export_id, conv_seq, deleted_count, has_deleted_messages FROM ${conversation_summary}
