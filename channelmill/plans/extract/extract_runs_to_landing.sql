SELECT r.channel, workflow,
    CASE
        WHEN c.reason IS NOT NULL THEN 'channel_failed'
        WHEN workflow IN {{failed_video_runs}} THEN 'videos_failed'
        WHEN videos IS NULL THEN 'no_videos'
        ELSE 'landed'
    END AS status,
    (c.reason IS NULL)::BIGINT AS channel_rows,
    if(c.reason IS NULL, coalesce(videos, 0), 0) AS video_rows,
    if(c.reason IS NULL, coalesce(comments, 0), 0) AS comment_rows
FROM channel_runs r
JOIN {{current_channel_responses}} c USING (workflow)
LEFT JOIN (SELECT workflow, count(*) AS videos FROM {{extracted_videos}} GROUP BY ALL) USING (workflow)
LEFT JOIN (SELECT workflow, count(*) AS comments FROM {{extracted_comments}} GROUP BY ALL) USING (workflow)
