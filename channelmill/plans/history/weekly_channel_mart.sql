WITH seen AS (
    SELECT 'channel' AS kind, channel_id AS id, * FROM {{typed_channels}}
    UNION ALL BY NAME SELECT 'video' AS kind, video_id AS id, * FROM {{typed_videos}}
    UNION ALL BY NAME SELECT 'comment' AS kind, comment_id AS id, * FROM {{typed_comments}}
),
counted AS (
    SELECT *, date_trunc('week', ingested_at)::DATE AS week_start
    FROM seen
    WHERE id IS NOT NULL AND published_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel, week_start, kind, id
        ORDER BY ingested_at DESC, workflow DESC, published_at DESC, line_no DESC
    ) = 1
),
compared AS (
    SELECT *, lag(id) OVER history IS NULL AS is_new,
        try_cast(view_count::HUGEINT - lag(view_count) OVER history AS BIGINT) AS gained,
        min(week_start) OVER (PARTITION BY channel, author_display_name) AS author_since
    FROM counted
    WINDOW history AS (PARTITION BY channel, kind, id ORDER BY week_start)
)
SELECT channel, week_start, max(subscriber_count) FILTER (kind = 'channel' AND id = channel) AS subscriber_count,
    count(*) FILTER (kind = 'video') AS video_count, try_cast(coalesce(sum(gained), 0) AS BIGINT) AS views_gained,
    count(*) FILTER (kind = 'video' AND is_new) AS new_videos,
    count(*) FILTER (kind = 'comment' AND is_new) AS new_comments,
    count(DISTINCT author_display_name) FILTER (week_start = author_since) AS new_commenters
FROM compared
GROUP BY ALL
