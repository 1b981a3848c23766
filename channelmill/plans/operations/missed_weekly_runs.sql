WITH runs AS (
    SELECT channel, timezone('UTC', started_at) AS started,
        date_trunc('week', timezone('Asia/Tokyo', started_at))::DATE AS monday
    FROM channel_runs
),
due AS (
    SELECT channel, unnest(generate_series(since, (SELECT max(monday) FROM runs), INTERVAL 7 DAY))::DATE AS monday
    FROM (SELECT channel, min(monday) AS since FROM runs GROUP BY ALL)
),
missed AS (
    SELECT channel, monday,
        (SELECT max(started) FROM runs r WHERE r.channel = due.channel AND r.monday < due.monday) AS previous_run_at,
        NOT EXISTS (FROM runs r WHERE r.channel = due.channel AND r.monday > due.monday) AS ongoing
    FROM due ANTI JOIN runs USING (channel, monday)
)
SELECT channel, min(monday) AS first_week, max(monday) AS last_week, count(*)::INT AS weeks_missed, previous_run_at,
    ongoing
FROM missed
GROUP BY ALL
