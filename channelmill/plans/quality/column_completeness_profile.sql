WITH cells AS (
    SELECT 'channel' AS kind, ingested_at,
        unnest(['channel_id', 'channel_name', 'published_at', 'subscriber_count', 'total_views', 'video_count'])
            AS column_name,
        unnest(
            [channel_id, channel_name, published_at] || [subscriber_count, total_views, video_count]::VARCHAR[]
        ) AS cell
    FROM landed_channels
    UNION ALL
    SELECT 'video', ingested_at,
        unnest(['video_id', 'title', 'published_at', 'duration', 'tags', 'view_count', 'like_count', 'comment_count']),
        unnest([video_id, title, published_at, duration, tags] || [view_count, like_count, comment_count]::VARCHAR[])
    FROM landed_videos
    UNION ALL
    SELECT 'comment', ingested_at,
        unnest(['video_id', 'comment_id', 'author_display_name', 'published_at', 'text_display', 'like_count']),
        unnest([video_id, comment_id, author_display_name, published_at, text_display, like_count::VARCHAR])
    FROM landed_comments
)
SELECT kind, column_name, date_trunc('week', timezone('UTC', ingested_at))::DATE AS week_start,
    count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (cell = if(regexp_matches(column_name, '_(count|views)$'), '0', '')) AS default_count,
    count(DISTINCT cell) AS distinct_count, count(cell) / count(*) AS completeness
FROM cells
GROUP BY kind, column_name, week_start
