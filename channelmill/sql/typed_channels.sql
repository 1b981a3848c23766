SELECT * REPLACE ({{published_time}} AS published_at, timezone('UTC', ingested_at) AS ingested_at)
FROM landed_channels
