WITH log AS (SELECT *, correlation_id AS workflow FROM {{log_records}}),
overdue AS (
    SELECT workflow
    FROM log attempt
    WHERE service = 'workflow' AND message = 'started'
        AND logged_at + INTERVAL 900 SECOND < (SELECT max(logged_at) FROM log)
        AND NOT EXISTS (
            FROM log
            WHERE workflow = attempt.workflow AND service = 'workflow'
                AND message IN ('succeeded', 'job failed', 'crawl failed')
                AND logged_at BETWEEN attempt.logged_at AND attempt.logged_at + INTERVAL 900 SECOND
        )
),
runs AS (
    SELECT date_trunc('week', timezone('Asia/Tokyo', started_at))::DATE AS week_start,
        workflow IN (SELECT workflow FROM log WHERE service = 'extract' AND message = 'finished') AS is_extracted,
        workflow IN (SELECT correlation_id FROM {{completions}} WHERE reason IS NULL) AS is_announced,
        workflow IN (SELECT workflow FROM log WHERE service = 'transform' AND message = 'finished') AS is_transformed,
        ending.message, workflow IN (FROM overdue) AS is_overdue
    FROM channel_runs
    LEFT JOIN {{run_endings}} ending ON ending.correlation_id = workflow
)
SELECT week_start, count(*) AS started, count(*) FILTER (is_extracted) AS extracted,
    count(*) FILTER (is_announced) AS announced, count(*) FILTER (is_transformed) AS transformed,
    count(*) FILTER (message = 'succeeded') AS succeeded, count(*) FILTER (message <> 'succeeded') AS failed,
    count(*) FILTER (is_overdue) AS over_limit
FROM runs
GROUP BY week_start
