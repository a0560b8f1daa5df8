WITH placed AS (
    SELECT *, date_trunc('month', conversation_datetime)::DATE AS month
    FROM stored_messages
    LEFT JOIN export_register USING (export_id)
)
SELECT
    CASE grouping(matter_id, custodian_email, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'custodian' WHEN 3 THEN 'matter' ELSE 'total'
    END AS level,
    matter_id, custodian_email, month,
    count(*) AS total_messages,
    count(*) FILTER (message_status = 'deleted') AS deleted_count,
    count(DISTINCT (export_id, conversation_uid)) FILTER (conversation_uid IS NOT NULL)
        AS conversation_count,
    count(DISTINCT sender_email) AS sender_count
FROM placed
GROUP BY ROLLUP (matter_id, custodian_email, month)
