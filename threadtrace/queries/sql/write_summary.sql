SELECT * REPLACE (
    nullif(conversation_id, '') AS conversation_id,
    nullif(platform_call_id, '') AS platform_call_id,
    '[''' || replace(array_to_string(participants, ''', '''), chr(10), '\n') || ''']' AS participants
)
FROM ${conversation_summary}
