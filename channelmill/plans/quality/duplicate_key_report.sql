SELECT kind, channel, workflow, record_id, count(*) AS copies, count(DISTINCT version) AS versions,
    count(DISTINCT version) FILTER (published IS NOT DISTINCT FROM latest) > 1 AS ambiguous
FROM (
    SELECT *, max(published) OVER (PARTITION BY kind, channel, workflow, record_id) AS latest
    FROM {{landed_records}}
    WHERE record_id IS NOT NULL
)
GROUP BY ALL
HAVING count(*) > 1
