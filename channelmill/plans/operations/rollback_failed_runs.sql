WITH payloads AS (
    SELECT correlation_id, detail.bucket_name AS bucket, detail.processed_base_path AS base
    FROM {{completions}} JOIN {{run_endings}} USING (correlation_id)
    WHERE message = 'job failed' AND bucket <> '' AND base <> ''
),
targets AS (
    SELECT correlation_id, bucket,
        split_part(if(starts_with(base, bucket || '/'), base[length(bucket) + 2:], base), '/processed_data/', 1) || '/'
            AS folder
    FROM payloads
)
SELECT bucket_name, object_key, size_bytes, count(correlation_id) > 0 AS deleted, min(correlation_id) AS deleted_for
FROM lake_objects LEFT JOIN targets ON bucket = bucket_name AND starts_with(object_key, folder)
GROUP BY ALL
