WITH domains AS (
    SELECT DISTINCT * EXCLUDE (sender_email),
        translate(
            string_split(sender_email, '@')[-1],
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS domain
    FROM ${conversation_members}
    WHERE contains(sender_email, '@') AND started_at IS NOT NULL
)
SELECT date_trunc('month', a.started_at)::DATE AS month, a.domain AS domain_a, b.domain AS domain_b,
    count(*) AS conversation_count,
    count(*) FILTER (a.has_deletion) AS with_deletion_count
FROM domains a
JOIN domains b USING (export_id, conversation_uid)
WHERE a.domain < b.domain
GROUP BY ALL
