SELECT video_id, workflow, counter, ingested_at, lag(workflow) OVER history AS previous_workflow,
    lag(new_value) OVER history AS old_value, new_value,
    CASE WHEN new_value < 0 THEN 'negative' WHEN new_value = 0 THEN 'zeroed' ELSE 'recount' END AS "pattern"
FROM (
    SELECT video_id, workflow, ingested_at, unnest(['view_count', 'like_count', 'comment_count']) AS counter,
        unnest([view_count, like_count, comment_count]) AS new_value
    FROM {{video_snapshots}}
)
WHERE new_value IS NOT NULL
WINDOW history AS (PARTITION BY video_id, counter ORDER BY ingested_at, workflow)
QUALIFY new_value < old_value
