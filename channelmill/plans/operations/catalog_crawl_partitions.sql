SELECT bucket_name, p[4] AS table_name, p[1][9:] AS channel, p[2][10:] AS workflow,
    's3://' || bucket_name || '/' || array_to_string(p[:4], '/') || '/' AS location,
    count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes, timezone('UTC', max(modified_at)) AS last_modified
FROM (SELECT *, string_split(object_key, '/') AS p FROM lake_objects)
WHERE len(p) = 5 AND p[1] LIKE 'channel=_%' AND p[2] LIKE 'workflow=_%' AND p[3] = 'processed_data' AND p[4] <> ''
    AND ends_with(p[5], '.parquet') AND p[5][1] NOT IN ('_', '.')
GROUP BY ALL
