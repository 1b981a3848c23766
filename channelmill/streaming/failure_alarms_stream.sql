SELECT service, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS failures
FROM {{windowed_failures}}
GROUP BY ALL
