SELECT log_id, s.correlation_id, logged_at AS started_at, min(event_time) AS completed_at,
    count(event_time) = 0 AS timed_out
FROM {{log_records}} s
LEFT JOIN {{completions}} e
    ON e.correlation_id = s.correlation_id AND event_time BETWEEN logged_at AND logged_at + INTERVAL 300 SECOND
WHERE service = 'extract' AND message = 'started' AND s.correlation_id IS NOT NULL
GROUP BY ALL
