WITH sized AS (
    SELECT matter_id, export_id, conversation_uid,
        count(*) FILTER (message_status = 'deleted') AS deleted_count,
        count(nullif(message_text, '')) AS message_count,
        count(DISTINCT sender_email) AS participant_count
    FROM stored_messages
    JOIN export_register USING (export_id)
    WHERE conversation_uid IS NOT NULL AND matter_id IS NOT NULL
    GROUP BY ALL
)
SELECT matter_id,
    row_number() OVER (
        PARTITION BY matter_id
        ORDER BY deleted_count DESC, message_count DESC, export_id, conversation_uid
    ) AS priority,
    * EXCLUDE (matter_id)
FROM sized
QUALIFY priority <= 20
