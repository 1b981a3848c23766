SELECT correlation_id, count(*) AS records, count(*) FILTER (log_level IN ('ERROR', 'FATAL')) AS failures,
    min(logged_at) AS first_at, max(logged_at) AS last_at,
    last(service ORDER BY logged_at, log_id) AS last_service,
    last(message ORDER BY logged_at, log_id) AS last_message,
    last(cause ORDER BY logged_at, log_id) FILTER (cause IS NOT NULL) AS last_cause,
    count(*) FILTER (service = 'transform' AND message = 'started') AS transform_attempts
FROM {{log_records}}
WHERE correlation_id IS NOT NULL
GROUP BY ALL
