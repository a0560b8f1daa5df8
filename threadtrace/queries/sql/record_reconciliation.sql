SELECT export_id,
    count(*) AS record_count,
    count(*) FILTER (kind = 'marker') AS marker_count,
    count(*) FILTER (kind = 'metadata') AS metadata_count,
    count(*) FILTER (kind = 'message') AS message_count,
    count(*) FILTER (kind = 'other') AS other_count,
    count(DISTINCT conv_seq) FILTER (kind = 'message') AS conversation_count,
    marker_count - count(DISTINCT conv_seq) FILTER (kind = 'message' AND conv_seq > 0)
        AS empty_block_count,
    count(*) FILTER (kind = 'message' AND conv_seq = 0) AS unmarked_message_count
FROM ${record_ledger}
GROUP BY export_id
