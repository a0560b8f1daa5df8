SELECT export_id, conversation_uid,
    count(*) AS entry_count,
    string_agg(entry, chr(10) ORDER BY place) AS transcript
FROM ${transcript_entries}
GROUP BY ALL
