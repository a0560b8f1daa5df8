WITH gaps AS (
    SELECT *,
        conversation_datetime > INTERVAL 60 SECONDS + lag(conversation_datetime)
            OVER (PARTITION BY sender_email ORDER BY conversation_datetime) AS after_pause
    FROM stored_messages
    WHERE sender_email IS NOT NULL AND conversation_datetime IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause)
            OVER (PARTITION BY sender_email ORDER BY conversation_datetime) AS burst
    FROM gaps
)
SELECT sender_email,
    min(conversation_datetime) AS burst_start,
    max(conversation_datetime) AS burst_end,
    count(*) AS total_messages,
    count(*) FILTER (message_status = 'deleted') AS deleted_count
FROM numbered
GROUP BY sender_email, burst
HAVING count(*) >= 2
