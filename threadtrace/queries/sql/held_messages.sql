SELECT hold_id, m.*
FROM legal_holds
JOIN stored_messages m ON sender_email = custodian_email
WHERE conversation_datetime >= starts_at AND (ends_at IS NULL OR conversation_datetime < ends_at)
