SELECT DISTINCT video_id, channel, view_count, lower(trim(piece, ' ')) AS tag
FROM (SELECT video_id, channel, view_count, unnest(string_split(tags, ',')) AS piece FROM {{current_videos}})
WHERE trim(piece, ' ') <> ''
