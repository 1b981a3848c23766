WITH marked AS (
    SELECT *,
        window_start > lag(window_start) OVER (PARTITION BY service ORDER BY window_start) + INTERVAL 10 MINUTE
            AS after_calm
    FROM {{windowed_failures}}
)
SELECT service, min(window_start) AS raised_at, max(window_start) + INTERVAL 10 MINUTE AS cleared_at,
    count(*) AS failures, count(DISTINCT correlation_id) AS runs_affected
FROM (SELECT *, count(*) FILTER (after_calm) OVER (PARTITION BY service ORDER BY window_start) AS episode FROM marked)
GROUP BY service, episode
