WITH maps AS (
    SELECT *,
        map_from_entries([(m.name, m.text) FOR m IN members]) AS texts,
        map_from_entries([(m.name, try_cast(m.text AS BIGINT)) FOR m IN members IF m.type LIKE '%BIGINT']) AS counts
    FROM {{line_fields}}
    WHERE kind IN ('channel', 'video', 'comment')
),
fields AS (
    SELECT channel, workflow, kind, line_no, line_text, texts, counts, members IS NULL AS broken,
        texts[kind || '_id'] AS record_id,
        if(kind = 'channel', texts['channel_id'], NULL) AS channel_id,
        if(kind = 'channel', texts['channel_name'], NULL) AS channel_name,
        if(kind = 'channel', counts['subscriber_count'], NULL) AS subscriber_count,
        if(kind = 'channel', counts['total_views'], NULL) AS total_views,
        if(kind = 'channel', counts['video_count'], NULL) AS video_count,
        if(kind <> 'channel', texts['video_id'], NULL) AS video_id,
        if(kind = 'video', texts['title'], NULL) AS title,
        texts['published_at'] AS published_at,
        if(kind = 'video', counts['view_count'], NULL) AS view_count,
        if(kind <> 'channel', counts['like_count'], NULL) AS like_count,
        if(kind = 'video', counts['comment_count'], NULL) AS comment_count,
        if(kind = 'video', texts['duration'], NULL) AS duration,
        if(kind = 'video', texts['tags'], NULL) AS tags,
        if(kind = 'comment', texts['comment_id'], NULL) AS comment_id,
        if(kind = 'comment', texts['author_display_name'], NULL) AS author_display_name,
        if(kind = 'comment', texts['text_display'], NULL) AS text_display
    FROM maps
)
SELECT *, {{published_time}} AS published FROM fields
