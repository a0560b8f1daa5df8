SELECT export_id, threshold::BIGINT AS burst_threshold_seconds,
    count(time_gap_seconds) AS gap_count,
    count(*) FILTER (time_gap_seconds <= threshold) AS burst_message_count,
    count(DISTINCT conversation_uid) FILTER (time_gap_seconds <= threshold)
        AS burst_conversation_count
FROM (SELECT *, unnest([10, 30, 60, 120, 300]) AS threshold FROM ${messages_with_gaps})
WHERE conversation_uid IS NOT NULL
GROUP BY export_id, threshold
