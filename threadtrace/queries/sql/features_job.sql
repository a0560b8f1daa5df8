WITH gaps AS (
    SELECT export_id, conversation_uid,
        count(time_gap_seconds) AS gap_count,
        max(time_gap_seconds) AS longest_gap_seconds
    FROM ${message_time_gaps}
    GROUP BY ALL
)
SELECT * EXCLUDE (total_messages)
FROM ${conversation_duration}
JOIN ${burst_activity} USING (export_id, conversation_uid)
JOIN gaps USING (export_id, conversation_uid)
