WITH exports AS (
    SELECT export_id FROM export_register
    UNION SELECT export_id FROM export_files
    UNION SELECT export_id FROM export_records
    UNION SELECT export_id FROM stored_messages
), counted AS (
    SELECT export_id,
        (SELECT count(*) FROM export_files t WHERE t.export_id = e.export_id) AS file_count,
        (SELECT count(*) FROM export_records t WHERE t.export_id = e.export_id) AS record_count,
        (SELECT count(*) FROM stored_messages t WHERE t.export_id = e.export_id) AS stored_count
    FROM exports e
)
SELECT c.export_id, matter_id, custodian_email, file_count, record_count, stored_count,
    CASE
        WHEN r.export_id IS NULL THEN 'unregistered'
        WHEN file_count + record_count + stored_count = 0 THEN 'no_data'
        ELSE 'present'
    END AS status
FROM counted c
LEFT JOIN export_register r ON r.export_id = c.export_id
