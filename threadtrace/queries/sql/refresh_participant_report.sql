WITH seen AS (
    SELECT sender_email,
        count(DISTINCT export_id) AS export_count,
        min(conversation_datetime) AS first_seen,
        max(conversation_datetime) AS last_seen
    FROM stored_messages
    GROUP BY ALL
)
SELECT * FROM ${participant_activity} JOIN seen USING (sender_email)
