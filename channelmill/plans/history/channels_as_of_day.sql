WITH seen AS (SELECT * FROM {{channel_snapshots}}),
calendar AS (
    SELECT channel_id,
        unnest(generate_series(
            first_day, (SELECT max(ingested_at)::DATE FROM {{typed_channels}}), INTERVAL 1 DAY
        ))::DATE AS as_of_date
    FROM (SELECT channel_id, min(ingested_at)::DATE AS first_day FROM seen GROUP BY ALL)
)
SELECT channel_id, as_of_date, workflow, channel_name, subscriber_count, total_views, video_count,
    (as_of_date - ingested_at::DATE)::INT AS age_days, age_days > 7 AS stale
FROM calendar JOIN seen USING (channel_id)
WHERE ingested_at::DATE <= as_of_date
QUALIFY row_number() OVER (PARTITION BY channel_id, as_of_date ORDER BY ingested_at DESC, workflow DESC) = 1
