SELECT channel,
    CASE
        WHEN total_seconds IS NULL OR total_seconds = 0 THEN 'unknown'
        WHEN total_seconds <= 60 THEN 'short'
        WHEN total_seconds <= 600 THEN 'medium'
        WHEN total_seconds <= 3600 THEN 'long'
        ELSE 'very_long'
    END AS length_band,
    count(*) AS video_count, median(view_count::DOUBLE) AS median_views,
    sum(like_count) FILTER (like_count > 0 AND view_count > 0)
        / sum(view_count) FILTER (like_count > 0 AND view_count > 0) AS like_rate
FROM {{current_videos}}
GROUP BY ALL
