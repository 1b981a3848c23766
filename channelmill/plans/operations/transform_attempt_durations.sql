SELECT correlation_id, attempt::INT AS attempt_no, min(logged_at) AS started_at,
    last(if(message IN ('finished', 'failed'), message, 'unfinished') ORDER BY logged_at, log_id) AS outcome,
    (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS "seconds",
    max(logged_at) > min(logged_at) + INTERVAL 300 SECOND AS over_limit
FROM (
    SELECT *,
        count(*) FILTER (message = 'started') OVER (PARTITION BY correlation_id ORDER BY logged_at, log_id) AS attempt
    FROM {{log_records}}
    WHERE service = 'transform' AND correlation_id IS NOT NULL
)
WHERE attempt > 0
GROUP BY ALL
