WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY export_id, conversation_uid ORDER BY row_num)
            - row_number() OVER (
                PARTITION BY export_id, conversation_uid, message_status ORDER BY row_num
            ) AS run,
        max(row_num) OVER (PARTITION BY export_id, conversation_uid) AS final_row_num
    FROM ${distinct_conversation_messages}
)
SELECT export_id, conversation_uid,
    min(row_num) AS first_row_num,
    max(row_num) AS last_row_num,
    count(*) AS run_length,
    count(DISTINCT sender_email) AS sender_count,
    bool_or(row_num = final_row_num) AS ends_conversation
FROM numbered
WHERE message_status = 'deleted'
GROUP BY export_id, conversation_uid, run
HAVING count(*) >= 2
