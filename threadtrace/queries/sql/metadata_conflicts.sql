WITH given AS (
    SELECT *, first(col2) OVER (PARTITION BY export_id, conv_seq, col1 ORDER BY file_offset) AS kept
    FROM ${classified_records}
    WHERE kind = 'metadata' AND col2 IS NOT NULL
)
SELECT export_id, conv_seq, col1 AS label, kept AS kept_value,
    arg_min(col2, file_offset) FILTER (col2 != kept) AS first_ignored_value,
    count(*) AS value_count,
    count(DISTINCT col2) AS distinct_count
FROM given
GROUP BY ALL
HAVING distinct_count >= 2
