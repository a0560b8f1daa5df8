WITH timed AS (
    SELECT *,
        isodow(conversation_datetime) >= 6 AS weekend,
        NOT weekend AND hour(conversation_datetime) NOT BETWEEN 8 AND 17 AS night
    FROM stored_messages
    WHERE sender_email IS NOT NULL AND conversation_datetime IS NOT NULL
)
SELECT sender_email,
    count(*) AS timed_count,
    count(*) FILTER (weekend) AS weekend_count,
    count(*) FILTER (night) AS night_count,
    (weekend_count + night_count) / timed_count AS off_hours_share,
    count(*) FILTER ((weekend OR night) AND message_status = 'deleted') AS off_hours_deleted_count
FROM timed
GROUP BY sender_email
