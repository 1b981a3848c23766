WITH weekly AS (
    SELECT *, date_trunc('week', ingested_at)::DATE AS week_start
    FROM {{video_snapshots}}
    QUALIFY row_number() OVER (PARTITION BY video_id, week_start ORDER BY ingested_at DESC, workflow DESC) = 1
),
gains AS (
    SELECT w.week_start, w.video_id, w.channel, w.title,
        try_cast(w.view_count::HUGEINT - p.view_count AS BIGINT) AS views_gained
    FROM weekly w JOIN weekly p ON p.video_id = w.video_id AND p.week_start = w.week_start - 7
),
charts AS (
    SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY views_gained DESC, video_id))::INT
        AS chart_rank, video_id, channel, title, views_gained
    FROM gains
    WHERE views_gained IS NOT NULL
    QUALIFY chart_rank <= 10
)
SELECT c.*, p.chart_rank AS previous_rank
FROM charts c LEFT JOIN charts p ON p.video_id = c.video_id AND p.week_start = c.week_start - 7
