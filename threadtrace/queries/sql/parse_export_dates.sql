WITH fields AS (
    SELECT export_id, file_offset, col2,
        regexp_extract(
            col2,
            '^(\d\d?)/(\d\d?| \d)/(\d\d)[\t-\r\x85\pZ]+(\d\d?):(\d\d?):(\d\d?)[\t-\r\x85\pZ]+([AaPp])[Mm]$',
            ['month', 'day', 'year', 'hour', 'minute', 'second', 'half']
        ) AS f
    FROM export_records
    WHERE col1 = 'Date and time:'
)
SELECT export_id, file_offset, col2 AS datetime_raw,
    CASE WHEN try_cast(f.second AS INT) <= 61 THEN
        try_strptime(
            concat_ws(' ', f.month, trim(f.day), f.year, f.hour, f.minute, upper(f.half) || 'M'),
            '%m %d %y %I %M %p'
        ) + to_seconds(try_cast(f.second AS INT))
    END AS parsed_datetime
FROM fields
