WITH loading AS (
    SELECT workflow
    FROM (SELECT *, item.snippet.publishedAt AS published_at FROM {{current_channel_responses}})
    WHERE reason IS NULL AND {{published_time}} IS NOT NULL
),
videos AS (SELECT * REPLACE ({{published_time}} AS published_at) FROM {{extracted_videos}})
SELECT artist_name_slug, timezone('UTC', started_at)::DATE AS ingest_date, workflow, video_id, title, published_at,
    view_count, {{total_seconds}} AS total_seconds
FROM videos JOIN loading USING (workflow) JOIN channel_runs USING (workflow)
WHERE published_at IS NOT NULL AND artist_name_slug <> ''
QUALIFY row_number() OVER (
    PARTITION BY workflow, video_id ORDER BY published_at DESC, response_id DESC, item_no DESC
) = 1
