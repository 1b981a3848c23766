WITH cleaned AS (SELECT * FROM {{clean_records}}),
loaded AS (
    SELECT channel, workflow,
        bool_or(workflow IN (SELECT correlation_id FROM {{run_endings}} WHERE message = 'job failed')) AS withdrawn
    FROM cleaned
    WHERE workflow IN (SELECT workflow FROM channel_runs WHERE artist_name_slug <> '')
    GROUP BY ALL
    HAVING bool_or(kind = 'channel') AND bool_or(kind = 'video') AND count(published) = count(*)
)
SELECT channel, workflow, kind, withdrawn, coalesce(n, 0) AS rows_before, if(withdrawn, 0, rows_before) AS rows_after
FROM (SELECT *, unnest(['channel', 'video', 'comment']) AS kind FROM loaded)
LEFT JOIN (SELECT channel, workflow, kind, count(*) AS n FROM cleaned GROUP BY ALL) USING (channel, workflow, kind)
