SELECT * FROM {{typed_videos}} WHERE video_id IS NOT NULL AND published_at IS NOT NULL
