WITH cleaned AS (SELECT * FROM {{clean_records}}),
loading AS (
    SELECT channel, workflow
    FROM cleaned
    GROUP BY ALL
    HAVING bool_or(kind = 'channel') AND bool_or(kind = 'video') AND count(published) = count(*)
)
SELECT artist_name_slug, kind, timezone('UTC', ingested_at)::DATE AS ingest_date,
    artist_name_slug || '_' || kind AS table_name, count(DISTINCT workflow) AS run_count, count(*) AS row_count
FROM cleaned JOIN loading USING (channel, workflow) JOIN channel_runs USING (workflow)
WHERE artist_name_slug <> ''
GROUP BY ALL
