SELECT d.channel, d.workflow, item.id AS video_id, item.snippet.title AS title,
    item.snippet.publishedAt AS published_at,
    coalesce(try_cast(item.statistics.viewCount AS BIGINT), 0) AS view_count,
    coalesce(try_cast(item.statistics.likeCount AS BIGINT), 0) AS like_count,
    coalesce(try_cast(item.statistics.commentCount AS BIGINT), 0) AS comment_count,
    item.contentDetails.duration AS duration,
    coalesce(array_to_string(item.snippet.tags, ','), '') AS tags,
    d.response_id, item_no
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM {{current_video_responses}}) d
JOIN {{current_playlist_pages}} p ON d.workflow = p.workflow AND d.page_token IS NOT DISTINCT FROM p.page_token
WHERE list_contains(p.ids, item.id) AND d.workflow NOT IN {{failed_video_runs}}
