WITH missing AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
)
SELECT file_id, row_num,
    if(fields[1] IN (SELECT token FROM missing), NULL, fields[1]) AS col1,
    if(fields[2] IN (SELECT token FROM missing), NULL, fields[2]) AS col2
FROM ${delivered_fields}
QUALIFY NOT bool_or(unclosed OR len(fields) > 2) OVER (PARTITION BY file_id)
