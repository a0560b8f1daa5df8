WITH export_records AS MATERIALIZED ${files_as_exports}
SELECT * RENAME (export_id AS file_id) FROM ${transform_export}
