WITH searchable AS (
    SELECT export_id, conversation_uid, message_status,
        translate(message_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        count(*) OVER (PARTITION BY export_id, conversation_uid) AS size
    FROM stored_messages
    WHERE conversation_uid IS NOT NULL
), needles AS (
    SELECT term_id,
        translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS needle
    FROM search_terms
    WHERE term != ''
), found AS (
    SELECT term_id, export_id, conversation_uid, size, count(*) AS hits
    FROM searchable
    JOIN needles ON contains(folded, needle)
    WHERE message_status != 'deleted'
    GROUP BY ALL
)
SELECT term_id, term,
    coalesce(sum(hits), 0)::BIGINT AS message_count,
    count(hits) AS conversation_count,
    coalesce(sum(size), 0)::BIGINT AS review_message_count
FROM search_terms
LEFT JOIN found USING (term_id)
GROUP BY ALL
