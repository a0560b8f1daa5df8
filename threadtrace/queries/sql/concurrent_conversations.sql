WITH spans AS (
    SELECT sender_email, min(conversation_datetime) AS since, max(conversation_datetime) AS until
    FROM ${distinct_conversation_messages}
    WHERE sender_email IS NOT NULL AND conversation_datetime IS NOT NULL
    GROUP BY sender_email, export_id, conversation_uid
), overlap AS (
    SELECT *,
        (
            SELECT count(*) FROM spans o
            WHERE o.sender_email = s.sender_email AND s.since BETWEEN o.since AND o.until
        ) AS active
    FROM spans s
)
SELECT sender_email,
    count(*) AS conversation_count,
    max(active) AS peak_count,
    first(since ORDER BY active DESC, since) AS peak_at
FROM overlap
GROUP BY ALL
