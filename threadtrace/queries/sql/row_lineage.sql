SELECT export_id, file_offset, row_num FROM ${record_ledger}
