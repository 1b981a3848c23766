SELECT (row_number() OVER (ORDER BY view_count DESC, video_id))::INT AS video_rank, video_id, channel, title, view_count
FROM {{current_videos}}
WHERE view_count IS NOT NULL
QUALIFY video_rank <= 100
