SELECT sender_email,
    count(nullif(message_text, '')) AS message_count,
    count(DISTINCT (export_id, conversation_uid)) FILTER (conversation_uid IS NOT NULL)
        AS conversations_involved
FROM stored_messages
WHERE sender_email IS NOT NULL
GROUP BY ALL
