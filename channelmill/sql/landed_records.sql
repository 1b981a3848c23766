-- The landed rows of all kinds, with their fields as one comparable text.
SELECT *, {{published_time}} AS published
FROM (
    SELECT 'channel' AS kind, channel, workflow, line_no, ingested_at, channel_id AS record_id, published_at,
        json_array(channel_name, published_at, subscriber_count, total_views, video_count)::VARCHAR AS version
    FROM landed_channels
    UNION ALL
    SELECT 'video', channel, workflow, line_no, ingested_at, video_id, published_at,
        json_array(title, published_at, view_count, like_count, comment_count, duration, tags)::VARCHAR
    FROM landed_videos
    UNION ALL
    SELECT 'comment', channel, workflow, line_no, ingested_at, comment_id, published_at,
        json_array(video_id, author_display_name, published_at, text_display, like_count)::VARCHAR
    FROM landed_comments
)
