WITH counts AS (
    SELECT correlation_id,
        count(DISTINCT record_id) FILTER (kind = 'channel') AS channels,
        count(DISTINCT record_id) FILTER (kind = 'channel' AND published IS NOT NULL) AS timed_channels,
        count(DISTINCT record_id) FILTER (kind = 'video' AND published IS NOT NULL) AS videos,
        count(DISTINCT record_id) FILTER (kind = 'comment' AND published IS NOT NULL) AS comments
    FROM (SELECT DISTINCT correlation_id FROM {{completions}} WHERE reason IS NULL)
    LEFT JOIN {{landed_records}} ON workflow = correlation_id
    GROUP BY ALL
),
causes AS (
    SELECT *,
        CASE
            WHEN channels = 0 OR 10 * timed_channels < 9 * channels THEN 'quality rules failed for channel'
            WHEN videos = 0 THEN 'quality rules failed for video'
            WHEN timed_channels < channels THEN 'required column is null: channel.published_at'
        END AS cause
    FROM counts
)
SELECT correlation_id, if(cause IS NULL, 'SUCCESS', 'FAILED') AS status,
    if(cause IS NULL, channels, 0) AS channel_rows, if(cause IS NULL, videos, 0) AS video_rows,
    if(cause IS NULL, comments, 0) AS comment_rows,
    coalesce(
        'ETL Pipeline FAILED for ID: ' || correlation_id || '. Error: ' || cause,
        'ETL Pipeline SUCCESS ID: ' || correlation_id
    ) AS message
FROM causes
