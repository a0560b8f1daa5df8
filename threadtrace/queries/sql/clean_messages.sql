SELECT * FROM ${transform_export} ORDER BY export_id, row_num
