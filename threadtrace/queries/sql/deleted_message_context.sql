WITH messages AS ${distinct_conversation_messages}, surviving AS (
    SELECT * FROM messages WHERE message_status != 'deleted' AND message_text != ''
)
SELECT d.export_id, d.row_num, d.conversation_uid, d.sender_email,
    b.row_num AS before_row_num, b.sender_email AS before_sender, b.message_text AS before_text,
    a.row_num AS after_row_num, a.sender_email AS after_sender, a.message_text AS after_text
FROM messages d
ASOF LEFT JOIN surviving b
    ON b.export_id = d.export_id AND b.conversation_uid = d.conversation_uid AND b.row_num < d.row_num
ASOF LEFT JOIN surviving a
    ON a.export_id = d.export_id AND a.conversation_uid = d.conversation_uid AND a.row_num > d.row_num
WHERE d.message_status = 'deleted'
