SELECT channel, workflow, coalesce(kept, 0) < rows_before AS reprocessed, rows_before, coalesce(kept, 0) AS rows_after,
    try_cast(coalesce(likes, 0) AS BIGINT) AS likes_after
FROM (SELECT channel, workflow, count(*) AS rows_before FROM landed_comments GROUP BY ALL)
LEFT JOIN (
    SELECT channel, workflow, count(*) AS kept, sum(like_count) AS likes FROM {{clean_comments}} GROUP BY ALL
) USING (channel, workflow)
