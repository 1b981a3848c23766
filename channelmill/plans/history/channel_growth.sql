SELECT channel_id, workflow, ingested_at, subscriber_count, total_views,
    try_cast(subscriber_count::HUGEINT - lag(subscriber_count) OVER history AS BIGINT) AS subscribers_gained,
    try_cast(total_views::HUGEINT - lag(total_views) OVER history AS BIGINT) AS views_gained,
    try_cast(video_count::HUGEINT - lag(video_count) OVER history AS BIGINT) AS videos_gained,
    views_gained / (nullif(epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER history, 0) / 86400e6)
        AS views_per_day
FROM {{channel_snapshots}}
WINDOW history AS (PARTITION BY channel_id ORDER BY ingested_at, workflow)
