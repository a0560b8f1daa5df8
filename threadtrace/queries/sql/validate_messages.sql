SELECT export_id,
    count(*) AS row_count,
    count(*) - count(sender_email) AS null_sender_count,
    count(*) FILTER (message_sequence < 1) AS bad_sequence_count,
    null_sender_count + bad_sequence_count = 0 AS passed,
    CASE
        WHEN null_sender_count > 0 THEN 'sender_email contains null values'
        WHEN bad_sequence_count > 0 THEN 'message_sequence must be >= 1'
    END AS error
FROM stored_messages
GROUP BY export_id
