SELECT channel, window_start, window_start + INTERVAL 14 DAY AS window_end, count(*) AS row_count,
    count(video_id) FILTER (published_at IS NOT NULL) AS usable_rows,
    usable_rows / row_count AS completeness, 10 * usable_rows < 9 * row_count AS breached
FROM (
    SELECT *, date_trunc('week', ingested_at)::TIMESTAMP - unnest([INTERVAL 0 DAY, INTERVAL 7 DAY]) AS window_start
    FROM {{typed_videos}}
)
GROUP BY channel, window_start
