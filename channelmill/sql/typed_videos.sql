SELECT * REPLACE ({{published_time}} AS published_at, timezone('UTC', ingested_at) AS ingested_at),
    {{total_seconds}} AS total_seconds
FROM landed_videos
