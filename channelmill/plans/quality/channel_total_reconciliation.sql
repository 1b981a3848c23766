SELECT channel, workflow, video_count AS declared_videos, coalesce(videos, 0) AS harvested_videos,
    try_cast(declared_videos::HUGEINT - harvested_videos AS BIGINT) AS missing_videos,
    total_views AS declared_views, try_cast(coalesce(view_sum, 0) AS BIGINT) AS harvested_views,
    try_cast(declared_views::HUGEINT - harvested_views AS BIGINT) AS missing_views,
    coalesce(missing_videos = 0 AND missing_views = 0, false) AS matches
FROM {{clean_channels}}
LEFT JOIN (
    SELECT channel, workflow, count(*) AS videos, sum(view_count) AS view_sum FROM {{clean_videos}} GROUP BY ALL
) USING (channel, workflow)
WHERE channel_id = channel
