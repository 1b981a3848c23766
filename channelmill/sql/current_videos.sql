SELECT * FROM {{usable_videos}}
QUALIFY row_number() OVER (
    PARTITION BY video_id ORDER BY ingested_at DESC, workflow DESC, published_at DESC, line_no DESC
) = 1
