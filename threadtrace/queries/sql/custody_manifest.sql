WITH usable AS (
    SELECT file_id,
        lead(file_id) OVER (PARTITION BY export_id ORDER BY received_at, file_id) AS next_file_id
    FROM ${well_formed_files}
)
SELECT file.file_id, export_id, file_name, received_at,
    strlen(content) AS byte_count,
    sha256(content) AS sha256,
    first_value(file.file_id) OVER (PARTITION BY content ORDER BY received_at, file.file_id)
        AS first_copy_file_id,
    CASE WHEN usable.file_id IS NULL THEN 'rejected'
         WHEN next_file_id IS NULL THEN 'current'
         ELSE 'superseded' END AS disposition,
    next_file_id AS superseded_by
FROM export_files AS file
LEFT JOIN usable ON usable.file_id = file.file_id
