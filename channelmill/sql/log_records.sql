SELECT DISTINCT log_id, timezone('UTC', logged_at) AS logged_at, service, log_level, correlation_id, message,
    extra.cause AS cause
FROM run_logs
