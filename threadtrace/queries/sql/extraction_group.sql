SELECT export_id, row_num, extraction_group_id FROM ${record_ledger}
