WITH reports AS (
    SELECT 'conversations_with_deleted_messages' AS report, *,
        row_number() OVER (ORDER BY deleted_message_count DESC, export_id, conversation_uid)
            AS position
    FROM ${conversations_with_deleted_messages}
    UNION ALL BY NAME
    SELECT 'participant_activity' AS report, *,
        row_number() OVER (ORDER BY message_count DESC, sender_email) AS position
    FROM ${participant_activity}
    UNION ALL BY NAME
    SELECT 'conversation_volume' AS report, *,
        row_number() OVER (ORDER BY message_count DESC, export_id, conversation_uid) AS position
    FROM ${conversation_volume}
    UNION ALL BY NAME
    SELECT 'timeline_activity' AS report, *, row_number() OVER (ORDER BY hour) AS position
    FROM ${timeline_activity}
)
SELECT report, position, export_id, conversation_uid, sender_email, hour, message_count,
    deleted_message_count, total_messages, conversations_involved, participant_count, has_deleted
FROM reports
