WITH channels AS (
    SELECT workflow, {{published_time}} IS NOT NULL AS has_time
    FROM (SELECT *, item.snippet.publishedAt AS published_at FROM {{current_channel_responses}})
    WHERE reason IS NULL
),
videos AS (
    SELECT workflow, count(DISTINCT video_id) FILTER ({{published_time}} IS NOT NULL) AS video_count
    FROM {{extracted_videos}}
    GROUP BY ALL
),
comments AS (
    SELECT workflow, count(DISTINCT comment_id) FILTER ({{published_time}} IS NOT NULL) AS comment_count
    FROM {{extracted_comments}}
    GROUP BY ALL
),
announced AS (
    SELECT *, CASE WHEN NOT has_time THEN 'channel' WHEN video_count = 0 THEN 'video' END AS failed_kind,
        failed_kind IS NULL AND artist_name_slug <> '' AS passed
    FROM channel_runs JOIN channels USING (workflow) JOIN videos USING (workflow) LEFT JOIN comments USING (workflow)
    WHERE artist_name_slug IS NOT NULL
)
SELECT workflow AS correlation_id, if(passed, 'SUCCESS', 'FAILED') AS status, passed::BIGINT AS channel_rows,
    if(passed, video_count, 0) AS video_rows, if(passed, coalesce(comment_count, 0), 0) AS comment_rows,
    if(
        passed,
        'ETL Pipeline SUCCESS ID: ' || workflow,
        'ETL Pipeline FAILED for ID: ' || workflow || '. Error: '
            || coalesce('quality rules failed for ' || failed_kind, 'no artist to load the run for')
    ) AS message
FROM announced
