SELECT export_id, file_offset, row_num, kind, conv_seq, extraction_group_id
FROM ${classified_records}
