SELECT video_id, channel, workflow, title, published_at, view_count, like_count, comment_count, duration, tags,
    first_seen_at, last_seen_at, runs_seen
FROM {{current_videos}}
JOIN (
    SELECT video_id, min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at,
        count(DISTINCT workflow) AS runs_seen
    FROM {{usable_videos}}
    GROUP BY ALL
) USING (video_id)
