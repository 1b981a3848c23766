WITH cleaned AS (
    SELECT channel, workflow, kind, count(*) AS n, count(published) AS timed FROM {{clean_lines}} GROUP BY ALL
),
lines AS (SELECT channel, workflow, kind, count(*) AS n FROM {{typed_lines}} GROUP BY ALL),
runs AS (
    SELECT r.channel, r.workflow, unnest(['channel', 'video', 'comment']) AS kind,
        CASE
            WHEN c.n IS NULL OR v.n IS NULL OR 10 * c.timed < 9 * c.n THEN 'failed_quality'
            WHEN c.timed < c.n OR coalesce(a.artist_name_slug, '') = '' THEN 'refused'
            ELSE 'published'
        END AS status
    FROM (SELECT DISTINCT channel, workflow FROM landing_lines) r
    LEFT JOIN cleaned c ON c.channel = r.channel AND c.workflow = r.workflow AND c.kind = 'channel'
    LEFT JOIN cleaned v ON v.channel = r.channel AND v.workflow = r.workflow AND v.kind = 'video'
    LEFT JOIN channel_runs a ON a.workflow = r.workflow
)
SELECT channel, workflow, kind, status, coalesce(lines.n, 0) AS rows_read, coalesce(cleaned.n, 0) AS rows_clean,
    if(status = 'published', rows_clean, 0) AS rows_published
FROM runs
LEFT JOIN lines USING (channel, workflow, kind)
LEFT JOIN cleaned USING (channel, workflow, kind)
