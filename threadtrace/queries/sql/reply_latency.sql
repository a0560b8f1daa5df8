WITH turns AS (
    SELECT sender_email AS responder,
        lag(sender_email) OVER in_order AS addressee,
        date_diff('microsecond', lag(conversation_datetime) OVER in_order, conversation_datetime)
            / 1e6 AS delay
    FROM ${distinct_conversation_messages}
    WINDOW in_order AS (PARTITION BY export_id, conversation_uid ORDER BY row_num)
), pairs AS (
    SELECT responder, addressee,
        count(*) AS reply_count,
        count(*) FILTER (delay >= 0) AS timed_count,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM turns
    WHERE responder != addressee
    GROUP BY ALL
)
SELECT * EXCLUDE (delays),
    (delays[(timed_count + 1) // 2] + delays[timed_count // 2 + 1]) / 2 AS median_seconds,
    delays[-1] AS longest_seconds
FROM pairs
