SELECT row_number() OVER (ORDER BY export_id, row_num) AS position, export_id, row_num
FROM ${transform_export}
