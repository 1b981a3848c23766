SELECT service, correlation_id, time_bucket(INTERVAL 10 MINUTE, logged_at) AS window_start
FROM {{log_records}}
WHERE log_level IN ('ERROR', 'FATAL')
