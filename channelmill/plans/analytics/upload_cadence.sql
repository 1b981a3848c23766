WITH videos AS (
    SELECT channel, video_id, published_at,
        (epoch_us(published_at) - lag(epoch_us(published_at)) OVER uploads) / 86400e6 AS gap,
        date_diff('month', lag(published_at) OVER uploads, published_at) > 1 AS after_break
    FROM {{current_videos}}
    WINDOW uploads AS (PARTITION BY channel ORDER BY published_at, video_id)
),
streaks AS (
    SELECT channel, count(DISTINCT date_trunc('month', published_at)) AS active_months
    FROM (
        SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY channel ORDER BY published_at, video_id) AS streak
        FROM videos
    )
    GROUP BY channel, streak
)
SELECT channel, count(*) AS video_count, min(published_at) AS first_published_at,
    max(published_at) AS last_published_at, median(gap) AS median_gap_days, max(gap) AS longest_gap_days,
    (SELECT max(active_months) FROM streaks s WHERE s.channel = videos.channel)::INT AS longest_month_streak
FROM videos
GROUP BY channel
