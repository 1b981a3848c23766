WITH stored AS (
    SELECT *,
        epoch_us(max(ingested_at) OVER ()) - epoch_us(max(ingested_at) OVER (PARTITION BY kind, record_id))
            > 30 * 86400000000 AS has_vanished
    FROM {{clean_records}}
    WHERE kind <> 'channel'
)
SELECT channel, workflow, kind, count(*) AS rows_before, count(*) FILTER (has_vanished) AS rows_deleted,
    count(*) FILTER (NOT has_vanished) AS rows_after
FROM stored
GROUP BY ALL
