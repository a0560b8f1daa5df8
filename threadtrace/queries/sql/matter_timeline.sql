WITH timed AS (
    SELECT matter_id, date_trunc('hour', conversation_datetime) AS hour, message_status
    FROM stored_messages
    JOIN export_register USING (export_id)
    WHERE matter_id IS NOT NULL AND conversation_datetime IS NOT NULL
), grid AS (
    SELECT matter_id, day + to_hours(unnest(range(24))) AS hour
    FROM (SELECT DISTINCT matter_id, hour::DATE AS day FROM timed)
), hourly AS (
    SELECT matter_id, hour,
        count(message_status) AS message_count,
        count(*) FILTER (message_status = 'deleted') AS deleted_count
    FROM grid
    LEFT JOIN timed USING (matter_id, hour)
    GROUP BY ALL
)
SELECT *,
    sum(message_count) OVER (
        PARTITION BY matter_id ORDER BY hour RANGE INTERVAL 23 HOURS PRECEDING
    )::BIGINT AS trailing_count
FROM hourly
