WITH messages AS (SELECT DISTINCT * FROM stored_messages)
SELECT d.export_id, d.row_num, conversation_id, sender_email,
    count(*) AS copy_count,
    count(DISTINCT c.message_text) AS text_count,
    min(c.export_id) AS source_export_id,
    first(c.row_num ORDER BY c.export_id, c.row_num) AS source_row_num,
    first(c.message_text ORDER BY c.export_id, c.row_num) AS surviving_text
FROM messages d
JOIN messages c USING (conversation_id, sender_email, message_sequence, conversation_datetime)
WHERE d.message_status = 'deleted'
    AND c.export_id != d.export_id AND c.message_status != 'deleted' AND c.message_text != ''
GROUP BY ALL
