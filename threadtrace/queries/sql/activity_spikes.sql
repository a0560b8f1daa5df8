WITH daily AS (
    SELECT sender_email, conversation_datetime::DATE AS day,
        count(*) AS message_count,
        count(*) FILTER (message_status = 'deleted') AS deleted_count
    FROM stored_messages
    WHERE sender_email IS NOT NULL AND conversation_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT d.sender_email, d.day, d.message_count,
    coalesce(sum(p.message_count), 0)::BIGINT AS prior_count, d.deleted_count
FROM daily d
LEFT JOIN daily p ON p.sender_email = d.sender_email AND d.day - p.day BETWEEN 1 AND 28
GROUP BY d.sender_email, d.day, d.message_count, d.deleted_count
HAVING d.message_count >= 10 AND 28 * d.message_count > 5 * prior_count
