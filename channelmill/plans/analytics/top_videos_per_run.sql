SELECT channel, workflow,
    (row_number() OVER (PARTITION BY channel, workflow ORDER BY view_count DESC NULLS LAST, video_id))::INT
        AS video_rank,
    video_id, title, view_count,
    CASE WHEN sum(view_count) OVER run > 0 THEN view_count / sum(view_count) OVER run END AS view_share
FROM {{clean_videos}}
WINDOW run AS (PARTITION BY channel, workflow)
QUALIFY video_rank <= 10
