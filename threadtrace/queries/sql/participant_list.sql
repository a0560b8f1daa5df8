SELECT export_id, conv_seq, participants FROM ${conversation_summary}
