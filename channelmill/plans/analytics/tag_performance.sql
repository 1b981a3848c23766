SELECT tag, count(*) AS video_count, count(DISTINCT channel) AS channel_count,
    try_cast(coalesce(sum(view_count), 0) AS BIGINT) AS view_sum, median(view_count::DOUBLE) AS median_views,
    first(video_id ORDER BY view_count DESC NULLS LAST, video_id) AS top_video_id
FROM {{video_tags}}
GROUP BY ALL
