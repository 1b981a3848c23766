SELECT * FROM {{usable_comments}}
QUALIFY row_number() OVER (
    PARTITION BY comment_id ORDER BY ingested_at DESC, workflow DESC, published_at DESC, line_no DESC
) = 1
