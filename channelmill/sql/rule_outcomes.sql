-- The ten rules on the rows of `checked`, which the enclosing statement defines, for every landed run.
WITH rules AS (
    SELECT channel, workflow, kind, list_position(['channel', 'video', 'comment'], kind) AS kind_no,
        unnest(['IsComplete', 'IsUnique', 'Completeness', 'Completeness']) AS rule_type,
        unnest([kind || '_id', kind || '_id', 'published_at', 'total_seconds']) AS column_name
    FROM (
        SELECT *, unnest(['channel', 'video', 'comment']) AS kind
        FROM (SELECT DISTINCT channel, workflow FROM {{landed_records}})
    )
),
counts AS (
    SELECT channel, workflow, kind, count(*) AS n, count(record_id) AS ids,
        count(DISTINCT record_id) AS distinct_ids, count(published) AS times
    FROM checked
    GROUP BY ALL
),
measured AS (
    SELECT *,
        CASE
            WHEN rule_type = 'IsComplete' THEN ids
            WHEN rule_type = 'IsUnique' THEN distinct_ids
            WHEN column_name = 'published_at' THEN times
            ELSE n
        END AS good,
        CASE
            WHEN n IS NULL THEN kind = 'comment'
            WHEN rule_type = 'IsComplete' THEN good = n
            WHEN rule_type = 'IsUnique' THEN good = ids
            ELSE 10 * good >= 9 * n
        END AS holds
    FROM rules LEFT JOIN counts USING (channel, workflow, kind)
    WHERE column_name <> 'total_seconds' OR kind = 'video'
)
SELECT channel, workflow, kind, kind_no, rule_type, column_name, coalesce(n, 0) AS row_count, good / n AS metric,
    if(holds, 'Passed', 'Failed') AS outcome,
    CASE
        WHEN holds THEN NULL
        WHEN n IS NULL THEN format('the run has no {} rows', kind)
        WHEN rule_type = 'IsUnique' THEN format('{} of {} rows repeat a {}', ids - good, n, column_name)
        ELSE format('{} of {} rows have no {}', n - good, n, column_name)
    END AS failure_reason
FROM measured
