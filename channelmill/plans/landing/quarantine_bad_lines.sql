WITH lines AS (
    SELECT *,
        CASE kind
            WHEN 'channel' THEN ['subscriber_count', 'total_views', 'video_count']
            WHEN 'video' THEN ['view_count', 'like_count', 'comment_count']
            ELSE ['like_count']
        END AS count_fields
    FROM {{typed_lines}}
),
reasons AS (
    SELECT *,
        CASE
            WHEN broken THEN 'broken'
            WHEN record_id IS NULL THEN 'missing_id'
            WHEN published IS NULL THEN 'bad_time'
            WHEN len([f FOR f IN count_fields IF texts[f] IS NOT NULL AND counts[f] IS NULL]) > 0 THEN 'wrong_type'
        END AS reason
    FROM lines
)
SELECT channel, workflow, kind, line_no, reason,
    reason IN ('broken', 'missing_id') OR (reason = 'bad_time' AND kind <> 'channel') AS dropped, line_text
FROM reasons
WHERE reason IS NOT NULL
