WITH pairs AS (
    SELECT export_id, file_id,
        lag(file_id) OVER (PARTITION BY export_id ORDER BY received_at, file_id) AS previous_file_id
    FROM ${well_formed_files}
)
SELECT export_id, previous_file_id, p.file_id, conversation_id, sender_email, message_text,
    count(*) FILTER (m.file_id = previous_file_id) AS previous_count,
    count(*) FILTER (m.file_id = p.file_id) AS current_count
FROM (SELECT *, unnest([previous_file_id, file_id]) AS either FROM pairs) p
JOIN ${export_job} m ON m.file_id = either
WHERE previous_file_id IS NOT NULL
GROUP BY ALL
HAVING previous_count != current_count
