SELECT export_id, conversation_uid,
    count(*) FILTER (time_gap_seconds <= 60) AS burst_message_count,
    count(nullif(message_text, '')) AS total_messages,
    CASE
        WHEN total_messages > 0 THEN burst_message_count / total_messages
        WHEN burst_message_count > 0 THEN 'inf'::DOUBLE
    END AS burst_ratio,
    60::BIGINT AS burst_threshold_seconds
FROM ${messages_with_gaps}
WHERE conversation_uid IS NOT NULL
GROUP BY export_id, conversation_uid
