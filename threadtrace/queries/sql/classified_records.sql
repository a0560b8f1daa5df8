WITH kinds AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(col1, 'APD\p{Nd}+\n?') THEN 'marker'
            WHEN regexp_full_match(col1, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?')
                THEN 'message'
            WHEN col1 IN ('Conversation Identifier:', 'Platform Call ID:', 'Date and time:')
                THEN 'metadata'
            ELSE 'other'
        END AS kind
    FROM export_records
), numbered AS (
    SELECT *,
        row_number() OVER in_file AS row_num,
        sum((kind = 'marker')::INT) OVER in_file::BIGINT AS conv_seq
    FROM kinds
    WINDOW in_file AS (PARTITION BY export_id ORDER BY file_offset ROWS UNBOUNDED PRECEDING)
)
SELECT *,
    max(if(kind = 'marker', col1, NULL)) OVER (PARTITION BY export_id, conv_seq)
        AS extraction_group_id
FROM numbered
