SELECT comment_id, artist_name_slug, c.video_id, v.title AS video_title, v.view_count AS video_views,
    author_display_name, text_display, c.like_count, c.published_at AS commented_at,
    floor((epoch_us(c.published_at) - epoch_us(v.published_at)) / 1e6)::BIGINT AS delay_seconds
FROM {{current_comments}} c
LEFT JOIN channel_runs r ON r.workflow = c.workflow
LEFT JOIN {{current_videos}} v ON v.video_id = c.video_id
