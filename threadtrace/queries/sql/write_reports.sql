SELECT 'conversations_with_deleted_messages' AS table_name, count(*) AS row_count,
    coalesce(sum(deleted_message_count), 0)::BIGINT AS control_total
FROM ${conversations_with_deleted_messages}
UNION ALL
SELECT 'participant_activity', count(*), coalesce(sum(message_count), 0)::BIGINT
FROM ${participant_activity}
UNION ALL
SELECT 'conversation_volume', count(*), coalesce(sum(message_count), 0)::BIGINT
FROM ${conversation_volume}
UNION ALL
SELECT 'timeline_activity', count(*), coalesce(sum(message_count), 0)::BIGINT
FROM ${timeline_activity}
UNION ALL
SELECT 'message_time_gaps', count(*), count(time_gap_seconds)
FROM ${message_time_gaps}
UNION ALL
SELECT 'conversation_duration', count(*), coalesce(sum(message_count), 0)::BIGINT
FROM ${conversation_duration}
UNION ALL
SELECT 'burst_activity', count(*), coalesce(sum(burst_message_count), 0)::BIGINT
FROM ${burst_activity}
