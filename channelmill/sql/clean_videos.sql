SELECT * FROM {{usable_videos}}
QUALIFY row_number() OVER (PARTITION BY channel, workflow, video_id ORDER BY published_at DESC, line_no DESC) = 1
