WITH unrecognized AS (
    SELECT *,
        translate(
            trim(coalesce(col1, ''), ' ' || chr(9) || chr(10) || chr(13)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS tidy
    FROM ${classified_records}
    WHERE kind = 'other'
)
SELECT export_id, row_num, conv_seq, col1, col2,
    CASE
        WHEN tidy = '' THEN 'blank'
        WHEN contains(tidy, '@') THEN 'sender'
        WHEN starts_with(tidy, 'apd') THEN 'marker'
        WHEN regexp_full_match(tidy, '(conversation identifier|platform call id|date and time):?')
            THEN 'label'
        ELSE 'unknown'
    END AS resembles
FROM unrecognized
