WITH spellings AS (
    SELECT sender_email,
        translate(sender_email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded_email,
        count(*) AS row_count
    FROM stored_messages
    WHERE sender_email IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    count(*) OVER (PARTITION BY folded_email) AS spelling_count,
    row_number() OVER (PARTITION BY folded_email ORDER BY row_count DESC, sender_email) = 1
        AS is_most_used
FROM spellings
QUALIFY spelling_count >= 2
