SELECT channel, workflow, kind, record_id, line_no, published AS published_at,
    coalesce(channel_name, title, text_display) AS record_text,
    CASE kind WHEN 'channel' THEN total_views WHEN 'video' THEN view_count ELSE like_count END AS record_count
FROM {{clean_lines}}
