SELECT *,
    CASE
        WHEN error_reason IS NOT NULL THEN 'error'
        WHEN items IS NULL THEN 'no_items'
        WHEN len([
            1 FOR i IN items IF i.id IS NULL OR i.snippet.title IS NULL OR i.snippet.publishedAt IS NULL
                OR i.statistics IS NULL OR i.contentDetails.duration IS NULL
        ]) > 0 THEN 'missing_field'
        WHEN len([
            1 FOR i IN items IF NOT regexp_full_match(i.statistics.viewCount, '\d{1,18}')
                OR NOT regexp_full_match(i.statistics.likeCount, '\d{1,18}')
                OR NOT regexp_full_match(i.statistics.commentCount, '\d{1,18}')
        ]) > 0 THEN 'bad_count'
    END AS reason
FROM video_responses
QUALIFY row_number() OVER (PARTITION BY workflow, page_token ORDER BY response_id DESC) = 1
