WITH top AS (
    SELECT workflow, video_id, row_number() OVER (PARTITION BY workflow ORDER BY view_count DESC, video_id) AS place
    FROM {{extracted_videos}}
    QUALIFY place <= 10
),
threads AS (
    SELECT channel, workflow, video_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM {{current_comment_responses}}
    WHERE reason IS NULL
)
SELECT channel, workflow, place::INT AS video_rank, item_no::INT AS comment_rank, video_id, item.id AS comment_id,
    item.snippet.topLevelComment.snippet.authorDisplayName AS author_display_name,
    item.snippet.topLevelComment.snippet.publishedAt AS published_at,
    item.snippet.topLevelComment.snippet.textDisplay AS text_display,
    item.snippet.topLevelComment.snippet.likeCount AS like_count
FROM top JOIN threads USING (workflow, video_id)
WHERE item_no <= 10
