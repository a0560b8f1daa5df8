SELECT file_id, row_num, conv_seq, sender_email, fields[2] AS original_text
FROM ${export_job}
JOIN ${delivered_fields} USING (file_id, row_num)
WHERE message_text = '' AND fields[2] != ''
