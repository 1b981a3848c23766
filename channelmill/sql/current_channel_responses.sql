SELECT *,
    CASE
        WHEN error_reason IS NOT NULL THEN 'error'
        WHEN items IS NULL OR len(items) = 0 THEN 'no_items'
        WHEN item.id IS NULL OR item.snippet.title IS NULL OR item.snippet.publishedAt IS NULL
            OR item.statistics IS NULL THEN 'missing_field'
        WHEN len([
            n FOR n IN [item.statistics.subscriberCount, item.statistics.viewCount, item.statistics.videoCount]
            IF NOT regexp_full_match(n, '\d{1,18}')
        ]) > 0 THEN 'bad_count'
    END AS reason
FROM (SELECT *, items[1] AS item FROM channel_responses)
QUALIFY row_number() OVER (PARTITION BY workflow ORDER BY response_id DESC) = 1
