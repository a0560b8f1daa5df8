SELECT file_id, export_id, received_at
FROM export_files
JOIN ${quarantine_malformed_files} USING (file_id, export_id)
WHERE first_bad_record IS NULL
