WITH runs AS (
    SELECT channel, workflow, 'media-lake.example/channel=' || channel || '/workflow=' || workflow || '/' AS base,
        count(*) FILTER (kind = 'channel' AND trim(line_text, ' ') <> '') AS channel_lines,
        count(*) FILTER (kind = 'video' AND trim(line_text, ' ') <> '') AS video_lines,
        count(*) FILTER (kind = 'comment' AND trim(line_text, ' ') <> '') AS comment_lines
    FROM landing_lines
    GROUP BY channel, workflow
)
SELECT runs.channel, workflow AS correlation_id, 'media-lake.example' AS bucket_name,
    ['s3://' || base || 'raw_data/data_' || k || '.json' FOR k IN ['channel', 'video', 'comment']] AS input_keys,
    base || 'dq_reports/' AS report_base_path, base || 'processed_data/' AS processed_base_path,
    artist_name_slug, artist_name_display, channel_lines, video_lines, comment_lines
FROM runs LEFT JOIN channel_runs USING (workflow)
