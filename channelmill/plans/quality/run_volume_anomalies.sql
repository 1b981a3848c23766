WITH runs AS (
    SELECT channel, workflow, timezone('UTC', min(ingested_at)) AS run_at,
        count(DISTINCT record_id) FILTER (kind = 'video') AS videos
    FROM {{landed_records}}
    WHERE kind <> 'comment'
    GROUP BY ALL
)
SELECT *,
    median(videos::DOUBLE) OVER (
        PARTITION BY channel ORDER BY run_at, workflow ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS baseline,
    CASE
        WHEN baseline IS NULL THEN 'first'
        WHEN videos < baseline / 2 THEN 'drop'
        WHEN videos > baseline * 2 THEN 'spike'
        ELSE 'normal'
    END AS verdict
FROM runs
