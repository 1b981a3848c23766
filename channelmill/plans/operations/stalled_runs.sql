WITH log AS (SELECT * FROM {{log_records}}),
overdue AS (
    SELECT correlation_id, min(logged_at) AS workflow_started_at
    FROM log ANTI JOIN {{run_endings}} USING (correlation_id)
    WHERE service = 'workflow' AND message = 'started'
    GROUP BY ALL
    HAVING min(logged_at) + INTERVAL 900 SECOND < (SELECT max(logged_at) FROM log)
),
folders AS (
    SELECT p[2][10:] AS correlation_id, list(array_to_string(p[3:], '/')) AS held
    FROM (SELECT string_split(object_key, '/') AS p FROM lake_objects WHERE bucket_name = 'media-lake.example')
    WHERE p[1] LIKE 'channel=_%' AND p[2] LIKE 'workflow=_%'
    GROUP BY ALL
)
SELECT correlation_id, workflow_started_at, logged_at AS last_seen_at, service AS last_service, message AS last_message,
    coalesce(array_to_string([
        k FOR k IN ['channel', 'video', 'comment']
        IF NOT list_contains(coalesce(held, []), 'processed_data/processed_' || k || '/_SUCCESS')
    ], ','), '') AS unwritten_kinds
FROM overdue JOIN log USING (correlation_id) LEFT JOIN folders USING (correlation_id)
QUALIFY row_number() OVER (PARTITION BY correlation_id ORDER BY logged_at DESC, log_id DESC) = 1
