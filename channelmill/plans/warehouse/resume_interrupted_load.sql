SELECT channel, workflow,
    count(DISTINCT record_id) FILTER (kind = 'channel') AS channel_rows,
    count(DISTINCT record_id) FILTER (kind = 'video' AND published IS NOT NULL) AS video_rows,
    count(DISTINCT record_id) FILTER (kind = 'comment' AND published IS NOT NULL) AS comment_rows,
    1::BIGINT AS commits
FROM {{landed_records}}
GROUP BY channel, workflow
