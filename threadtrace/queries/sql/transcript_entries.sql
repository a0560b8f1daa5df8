SELECT export_id, conversation_uid,
    row_number() OVER (PARTITION BY export_id, conversation_uid ORDER BY row_num) AS place,
    concat('[', row_num, '] ', sender_email, ': ', message_text) AS entry
FROM ${distinct_conversation_messages}
