SELECT ['artist_year', 'artist', 'year', 'total'][grouping(slug, released) + 1] AS grain,
    coalesce(slug, '(all)') AS artist, coalesce(released, '(all)') AS release_year, count(*) AS video_count,
    try_cast(coalesce(sum(view_count), 0) AS BIGINT) AS view_sum,
    try_cast(coalesce(sum(like_count), 0) AS BIGINT) AS like_sum,
    try_cast(coalesce(sum(comment_count), 0) AS BIGINT) AS comment_sum
FROM (
    SELECT v.*, coalesce(nullif(artist_name_slug, ''), '(unknown)') AS slug, year(published_at)::VARCHAR AS released
    FROM {{current_videos}} v LEFT JOIN channel_runs USING (workflow)
)
GROUP BY CUBE (slug, released)
HAVING count(*) > 0
