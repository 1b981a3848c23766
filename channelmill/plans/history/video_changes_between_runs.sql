WITH videos AS (SELECT * FROM {{clean_videos}}),
steps AS (
    SELECT channel, workflow,
        lag(workflow) OVER (PARTITION BY channel ORDER BY min(ingested_at), workflow) AS previous_workflow
    FROM videos
    GROUP BY channel, workflow
    QUALIFY previous_workflow IS NOT NULL
),
earlier AS (
    SELECT s.*, video_id, title, duration, tags, true AS present
    FROM steps s JOIN videos v ON v.channel = s.channel AND v.workflow = s.previous_workflow
),
later AS (
    SELECT s.*, video_id, title, duration, tags, true AS present
    FROM steps s JOIN videos v ON v.channel = s.channel AND v.workflow = s.workflow
)
SELECT channel, workflow, previous_workflow, video_id,
    CASE WHEN e.present IS NULL THEN 'added' WHEN l.present IS NULL THEN 'removed' ELSE 'edited' END AS change_type,
    e.title AS old_title, l.title AS new_title
FROM earlier e FULL JOIN later l USING (channel, workflow, previous_workflow, video_id)
WHERE e.present IS DISTINCT FROM l.present OR e.title IS DISTINCT FROM l.title
    OR e.duration IS DISTINCT FROM l.duration OR e.tags IS DISTINCT FROM l.tags
