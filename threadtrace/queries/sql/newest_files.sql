SELECT export_id, file_id
FROM ${well_formed_files}
QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY received_at DESC, file_id DESC) = 1
