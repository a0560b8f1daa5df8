SELECT * FROM ${newest_files} JOIN ${file_summaries} USING (file_id)
