WITH numbered AS (
    SELECT *,
        count(*) FILTER (time_gap_seconds > 60)
            OVER (PARTITION BY export_id, conversation_uid ORDER BY conversation_datetime) AS episode
    FROM ${messages_with_gaps}
    WHERE conversation_uid IS NOT NULL AND conversation_datetime IS NOT NULL
)
SELECT export_id, conversation_uid,
    min(conversation_datetime) AS episode_start,
    max(conversation_datetime) AS episode_end,
    count(*) AS total_messages,
    count(DISTINCT sender_email) AS participant_count,
    count(*) FILTER (message_status = 'deleted') AS deleted_count
FROM numbered
GROUP BY export_id, conversation_uid, episode
HAVING count(*) >= 2
