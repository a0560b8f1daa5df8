WITH counts AS (
    SELECT count(*) AS row_count,
        count(*) - count(conversation_id) AS conversation_id,
        count(*) - count(platform_call_id) AS platform_call_id,
        count(*) - count(conversation_datetime) AS conversation_datetime,
        count(*) - count(sender_email) AS sender_email,
        count(*) - count(message_text) AS message_text,
        count(*) - count(message_sequence) AS message_sequence
    FROM stored_messages
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count)
