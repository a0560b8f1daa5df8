WITH members AS ${conversation_members}
SELECT a.sender_email AS sender_a, b.sender_email AS sender_b,
    count(*) AS shared_conversations,
    count(*) FILTER (a.has_deletion) AS shared_with_deletion,
    count(DISTINCT export_id) AS export_count
FROM members a
JOIN members b USING (export_id, conversation_uid)
WHERE a.sender_email < b.sender_email
GROUP BY ALL
