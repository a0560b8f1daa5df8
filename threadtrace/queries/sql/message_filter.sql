SELECT export_id, file_offset, col1, col2 FROM ${classified_records} WHERE kind = 'message'
