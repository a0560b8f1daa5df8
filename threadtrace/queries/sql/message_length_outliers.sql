WITH kept AS (
    SELECT DISTINCT * FROM stored_messages WHERE message_status != 'deleted'
), quartiles AS (
    SELECT export_id,
        list(message_len ORDER BY message_len) AS lengths,
        lengths[ceil(count(*) / 4)::BIGINT] AS q1,
        lengths[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM kept
    WHERE message_len > 0
    GROUP BY export_id
)
SELECT export_id, row_num, conversation_uid, message_len,
    q3 + 3 * (q3 - q1) AS upper_limit,
    if(message_len <= 0, 'empty', 'long') AS finding
FROM kept
LEFT JOIN quartiles USING (export_id)
WHERE message_len <= 0 OR message_len > upper_limit
