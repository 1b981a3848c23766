SELECT channel, workflow, item.id AS channel_id, item.snippet.title AS channel_name,
    item.snippet.publishedAt AS published_at,
    coalesce(try_cast(item.statistics.subscriberCount AS BIGINT), 0) AS subscriber_count,
    coalesce(try_cast(item.statistics.viewCount AS BIGINT), 0) AS total_views,
    coalesce(try_cast(item.statistics.videoCount AS BIGINT), 0) AS video_count,
    item.contentDetails.relatedPlaylists.uploads AS uploads_playlist_id
FROM {{current_channel_responses}}
WHERE reason IS NULL
