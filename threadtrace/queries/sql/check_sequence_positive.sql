SELECT export_id, row_count, bad_sequence_count, bad_sequence_count = 0 AS passed,
    if(bad_sequence_count > 0, 'message_sequence must be >= 1', NULL) AS error
FROM ${validate_messages}
