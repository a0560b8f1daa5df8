SELECT export_id, row_count, null_sender_count, null_sender_count = 0 AS passed,
    if(null_sender_count > 0, 'sender_email contains null values', NULL) AS error
FROM ${validate_messages}
