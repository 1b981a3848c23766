WITH files AS (
    SELECT channel, workflow, count(DISTINCT kind) FILTER (kind IN ('channel', 'video', 'comment')) AS present
    FROM landing_lines
    GROUP BY ALL
),
cleaned AS (
    SELECT channel, workflow, count(*) FILTER (kind = 'channel') AS channels, count(*) FILTER (kind = 'video') AS videos,
        count(*) FILTER (kind = 'comment') AS comments, count(published) = count(*) AS all_timed
    FROM {{clean_lines}}
    GROUP BY ALL
)
SELECT channel, workflow AS correlation_id,
    CASE
        WHEN artist_name_slug IS NULL THEN 'not_started'
        WHEN present IS DISTINCT FROM 3 THEN 'missing_input'
        WHEN artist_name_slug <> '' AND channels > 0 AND videos > 0 AND all_timed THEN 'published'
        ELSE 'rejected'
    END AS outcome,
    if(outcome IN ('not_started', 'published'), coalesce(present, 0), 0) AS raw_files,
    if(outcome = 'published', channels, 0) AS channel_rows, if(outcome = 'published', videos, 0) AS video_rows,
    if(outcome = 'published', comments, 0) AS comment_rows
FROM channel_runs LEFT JOIN files USING (channel, workflow) LEFT JOIN cleaned USING (channel, workflow)
WHERE workflow IN (SELECT workflow FROM landing_lines)
