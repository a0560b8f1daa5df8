-- Every record of every file as a list of fields, found field by field.
WITH tokenized AS (
    SELECT file_id,
        regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', '') || chr(10),
            '"(?:[^"]|"")*$|(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?[,\r\n]'
        ) AS tokens
    FROM export_files
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM tokenized
), fields AS (
    SELECT *,
        regexp_extract(token, '(?s)^"((?:[^"]|"")*)"(.*).$', ['inside', 'behind']) AS quoted,
        count(*) FILTER (token[-1] != ',') OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
)
SELECT file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY line) AS row_num,
    list(
        if(token[1] = '"', replace(quoted.inside, '""', '"') || quoted.behind, left(token, -1))
        ORDER BY place
    ) AS fields,
    bool_or(regexp_full_match(token, '"(?:[^"]|"")*')) AS unclosed
FROM fields
GROUP BY file_id, line
HAVING NOT bool_and(regexp_full_match(token, '[ \t]*[\r\n]'))
