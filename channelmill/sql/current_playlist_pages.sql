SELECT *, [i.contentDetails.videoId FOR i IN items] AS ids,
    CASE
        WHEN error_reason IS NOT NULL THEN 'error'
        WHEN items IS NULL THEN 'no_items'
        WHEN len([1 FOR i IN items IF i.contentDetails.videoId IS NULL]) > 0 THEN 'missing_field'
    END AS reason
FROM playlist_pages
QUALIFY row_number() OVER (PARTITION BY workflow, page_token ORDER BY response_id DESC) = 1
