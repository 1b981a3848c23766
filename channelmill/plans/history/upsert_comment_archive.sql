SELECT comment_id, video_id, author_display_name, published_at, text_display, like_count, peak_like_count, edited,
    first_seen_at, last_seen_at
FROM {{current_comments}}
JOIN (
    SELECT comment_id, max(like_count) AS peak_like_count, count(DISTINCT text_display) > 1 AS edited,
        min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at
    FROM {{usable_comments}}
    GROUP BY ALL
) USING (comment_id)
