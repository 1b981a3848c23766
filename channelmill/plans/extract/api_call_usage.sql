WITH archived AS (
    SELECT * EXCLUDE (items), 'channel' AS api, len(items) AS item_count FROM channel_responses
    UNION BY NAME
    SELECT * EXCLUDE (items), 'playlist' AS api, len(items) AS item_count FROM playlist_pages
    UNION BY NAME
    SELECT * EXCLUDE (items), 'video' AS api, len(items) AS item_count FROM video_responses
    UNION BY NAME
    SELECT * EXCLUDE (items), 'comment' AS api, len(items) AS item_count FROM comment_responses
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY channel, workflow, api, page_token, video_id) AS try_no FROM archived
)
SELECT channel, workflow, api, count(*) AS calls, count(*) FILTER (try_no > 1) AS retries,
    count(error_reason) AS failed_calls, coalesce(sum(item_count), 0)::BIGINT AS items_returned,
    (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS seconds
FROM numbered
GROUP BY ALL
