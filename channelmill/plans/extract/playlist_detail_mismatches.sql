WITH listed AS (
    SELECT workflow, video_id, count(*) AS n
    FROM (SELECT workflow, unnest(ids) AS video_id FROM {{current_playlist_pages}} WHERE error_reason IS NULL)
    GROUP BY ALL
),
returned AS (
    SELECT workflow, item.id AS video_id, count(*) AS n
    FROM (SELECT workflow, unnest(items) AS item FROM {{current_video_responses}} WHERE error_reason IS NULL)
    GROUP BY ALL
)
SELECT workflow, video_id, if(returned.n IS NULL, 'no_details', 'not_listed') AS problem,
    coalesce(listed.n, 0) AS times_listed, coalesce(returned.n, 0) AS times_returned
FROM listed FULL JOIN returned USING (workflow, video_id)
WHERE video_id IS NOT NULL AND (listed.n IS NULL OR returned.n IS NULL)
