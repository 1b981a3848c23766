SELECT *,
    CASE
        WHEN error_reason IS NOT NULL THEN 'error'
        WHEN items IS NULL THEN 'no_items'
        WHEN len([
            1 FOR i IN items[:10] IF i.id IS NULL
                OR i.snippet.topLevelComment.snippet.authorDisplayName IS NULL
                OR i.snippet.topLevelComment.snippet.publishedAt IS NULL
                OR i.snippet.topLevelComment.snippet.textDisplay IS NULL
                OR i.snippet.topLevelComment.snippet.likeCount IS NULL
        ]) > 0 THEN 'missing_field'
    END AS reason
FROM comment_responses
QUALIFY row_number() OVER (PARTITION BY workflow, video_id ORDER BY response_id DESC) = 1
