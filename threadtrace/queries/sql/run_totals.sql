SELECT count(DISTINCT (export_id, conv_seq)) AS conversation_count, count(*) AS message_count
FROM ${record_ledger}
WHERE kind = 'message'
