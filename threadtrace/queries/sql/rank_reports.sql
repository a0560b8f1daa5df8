SELECT report, position, coalesce(deleted_message_count, message_count) AS measure,
    export_id, conversation_uid, sender_email
FROM ${investigation_job}
WHERE report != 'timeline_activity'
