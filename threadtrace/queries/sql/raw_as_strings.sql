SELECT export_id, file_offset, col1::VARCHAR AS col1, col2::VARCHAR AS col2 FROM export_records
