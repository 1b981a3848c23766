WITH complete AS (
    SELECT p[1][9:] AS channel, p[2][10:] AS workflow, timezone('UTC', max(modified_at)) AS last_modified
    FROM (SELECT *, string_split(object_key, '/') AS p FROM lake_objects WHERE bucket_name = 'media-lake.example')
    WHERE len(p) >= 3 AND p[1] LIKE 'channel=_%' AND p[2] LIKE 'workflow=_%'
    GROUP BY ALL
    HAVING count(*) FILTER (
        len(p) = 4 AND p[3] = 'raw_data' AND p[4] IN ('data_channel.json', 'data_video.json', 'data_comment.json')
    ) = 3
)
SELECT channel, workflow, artist_name_slug, last_modified, coalesce(reason, 'no_event') AS cause
FROM channel_runs
JOIN complete USING (channel, workflow)
LEFT JOIN {{completions}} ON correlation_id = workflow
WHERE artist_name_slug <> '' AND workflow NOT IN (SELECT correlation_id FROM {{completions}} WHERE reason IS NULL)
    AND workflow NOT IN (SELECT correlation_id FROM {{run_endings}})
QUALIFY row_number() OVER (PARTITION BY workflow ORDER BY event_time DESC, event_id DESC) = 1
