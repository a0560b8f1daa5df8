SELECT export_id, row_num, file_offset, marker_offset, id_offset, call_offset, date_offset
FROM ${record_ledger}
JOIN ${block_facts} USING (export_id, conv_seq)
WHERE kind = 'message'
