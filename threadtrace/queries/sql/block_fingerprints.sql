SELECT export_id, conv_seq, count(*) AS record_count,
    sha256(string_agg(
        coalesce(length(col1) || ':' || col1, '-') || coalesce(length(col2) || ':' || col2, '-'),
        '' ORDER BY file_offset
    )) AS fingerprint
FROM ${classified_records}
GROUP BY export_id, conv_seq
