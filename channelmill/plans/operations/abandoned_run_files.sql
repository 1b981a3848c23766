WITH folders AS (
    SELECT bucket_name, p[1][9:] AS channel, p[2][10:] AS workflow, count(*) AS object_count,
        sum(size_bytes)::BIGINT AS total_bytes, timezone('UTC', max(modified_at)) AS last_modified,
        list(array_to_string(p[3:], '/')) AS held
    FROM (SELECT *, string_split(object_key, '/') AS p FROM lake_objects)
    WHERE len(p) >= 3 AND p[1] LIKE 'channel=_%' AND p[2] LIKE 'workflow=_%'
    GROUP BY ALL
)
SELECT * EXCLUDE (held),
    coalesce(array_to_string(
        [k FOR k IN ['channel', 'video', 'comment'] IF NOT list_contains(held, 'raw_data/data_' || k || '.json')], ','
    ), '') AS missing_kinds
FROM folders ANTI JOIN {{completions}} e ON e.correlation_id = workflow
