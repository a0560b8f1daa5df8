SELECT export_id, file_offset, conv_seq FROM ${record_ledger}
