SELECT file_id AS export_id, row_num AS file_offset, col1, col2
FROM ${read_raw_export}
