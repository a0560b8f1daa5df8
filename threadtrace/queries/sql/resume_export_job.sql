SELECT file_id,
    if(first_bad_record IS NULL, 'done', 'rejected') AS status,
    count(DISTINCT conv_seq) AS conversation_count,
    count(row_num) AS message_count,
    count(*) FILTER (message_status = 'deleted') AS deleted_count
FROM ${quarantine_malformed_files}
LEFT JOIN ${export_job} USING (file_id)
GROUP BY ALL
