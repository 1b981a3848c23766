SELECT channel,
    (row_number() OVER (PARTITION BY channel ORDER BY like_sum DESC, comment_count DESC, author_display_name))::INT
        AS author_rank,
    author_display_name, comment_count, video_count, like_sum, last_comment_at
FROM (
    SELECT channel, author_display_name, count(*) AS comment_count, count(DISTINCT video_id) AS video_count,
        try_cast(coalesce(sum(like_count), 0) AS BIGINT) AS like_sum, max(published_at) AS last_comment_at
    FROM {{current_comments}}
    WHERE author_display_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY author_rank <= 10
