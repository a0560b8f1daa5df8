SELECT export_id, file_offset, col1, kind = 'marker' AS is_conv_start FROM ${classified_records}
