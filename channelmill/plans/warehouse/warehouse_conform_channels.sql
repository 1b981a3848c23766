SELECT channel, workflow, published_at, video_count, total_views, channel_id, subscriber_count, channel_name,
    bool_and(published_at IS NOT NULL) OVER (PARTITION BY channel, workflow) AS loaded
FROM {{clean_channels}}
