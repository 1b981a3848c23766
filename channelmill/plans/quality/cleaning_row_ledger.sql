SELECT channel, workflow, kind, rows_read, missing_id, missing_time, unreadable_time,
    rows_read - missing_id - missing_time - unreadable_time - rows_kept AS repeats, rows_kept
FROM (
    SELECT channel, workflow, kind, count(*) AS rows_read, count(*) FILTER (record_id IS NULL) AS missing_id,
        count(record_id) FILTER (kind <> 'channel' AND published_at IS NULL) AS missing_time,
        count(record_id) FILTER (kind <> 'channel' AND published_at IS NOT NULL AND published IS NULL)
            AS unreadable_time,
        count(DISTINCT record_id) FILTER (kind = 'channel' OR published IS NOT NULL) AS rows_kept
    FROM {{landed_records}}
    GROUP BY ALL
)
