SELECT bucket_name, if(piece IN ('raw_data', 'dq_reports', 'processed_data'), piece, 'other') AS area,
    CASE WHEN age_days >= 60 THEN 'expire' WHEN age_days >= 30 THEN 'transition' ELSE 'keep' END AS action,
    count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes, timezone('UTC', min(modified_at)) AS oldest_at
FROM (
    SELECT *, split_part(object_key, '/', 3) AS piece,
        (max(epoch_us(modified_at)) OVER () - epoch_us(modified_at)) // 86400000000 AS age_days
    FROM lake_objects
)
GROUP BY ALL
