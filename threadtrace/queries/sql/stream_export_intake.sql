SELECT * FROM ${well_formed_files} JOIN ${file_summaries} USING (file_id)
