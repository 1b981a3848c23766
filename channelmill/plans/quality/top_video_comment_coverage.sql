WITH comments AS (SELECT channel, workflow, video_id FROM {{clean_comments}}),
top AS (
    SELECT channel, workflow, video_id
    FROM {{clean_videos}}
    QUALIFY row_number() OVER (PARTITION BY channel, workflow ORDER BY view_count DESC NULLS LAST, video_id) <= 10
),
on_video AS (SELECT channel, workflow, video_id, count(*) AS n FROM comments GROUP BY ALL),
in_run AS (SELECT channel, workflow, count(*) AS run_comments FROM comments GROUP BY ALL)
SELECT channel, workflow, count(*) AS top_videos, count(*) - count(n) AS uncovered_videos,
    coalesce(sum(n), 0)::BIGINT AS comments_on_top,
    (coalesce(max(run_comments), 0) - coalesce(sum(n), 0))::BIGINT AS comments_elsewhere
FROM top LEFT JOIN on_video USING (channel, workflow, video_id) LEFT JOIN in_run USING (channel, workflow)
GROUP BY ALL
