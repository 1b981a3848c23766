SELECT video_id, milestone, min(ingested_at) AS first_seen_at,
    min(ingested_at) FILTER (view_count >= milestone) AS reached_at
FROM (SELECT *, (10 ** unnest(range(3, 10)))::BIGINT AS milestone FROM {{usable_videos}} WHERE view_count IS NOT NULL)
GROUP BY ALL
HAVING reached_at > first_seen_at
