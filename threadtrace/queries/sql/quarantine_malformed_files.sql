WITH findings AS (
    SELECT file_id, export_id,
        min(row_num) FILTER (len(fields) > 2 AND NOT unclosed) AS first_extra,
        min(row_num) FILTER (unclosed) AS first_unclosed,
        count(row_num) AS records
    FROM export_files
    LEFT JOIN ${delivered_fields} USING (file_id)
    GROUP BY file_id, export_id
)
SELECT file_id, export_id,
    CASE
        WHEN first_extra IS NOT NULL THEN 'extra_fields'
        WHEN first_unclosed IS NOT NULL THEN 'unclosed_quote'
        WHEN records = 0 THEN 'empty'
        ELSE 'accepted'
    END AS verdict,
    coalesce(first_extra, first_unclosed) AS first_bad_record,
    if(first_bad_record IS NULL, records, NULL) AS record_count
FROM findings
