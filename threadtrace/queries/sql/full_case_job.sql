WITH stored_messages AS MATERIALIZED (
    SELECT * FROM ${newest_files} JOIN ${export_job} USING (file_id)
)
SELECT * FROM ${write_reports}
UNION ALL
SELECT 'clean_messages', count(*), coalesce(sum(message_len), 0)::BIGINT FROM stored_messages
UNION ALL
SELECT 'conversation_summary', count(DISTINCT (export_id, conv_seq)), count(*) FROM stored_messages
