WITH declared AS (
    SELECT kind, expected, unnest(names) AS field_name
    FROM (
        VALUES
            ('channel', 'string', ['channel_id', 'channel_name', 'published_at']),
            ('channel', 'integer', ['subscriber_count', 'total_views', 'video_count']),
            ('video', 'string', ['video_id', 'title', 'published_at', 'duration', 'tags']),
            ('video', 'integer', ['view_count', 'like_count', 'comment_count']),
            ('comment', 'string', ['video_id', 'comment_id', 'author_display_name', 'published_at', 'text_display']),
            ('comment', 'integer', ['like_count'])
    ) fields (kind, expected, names)
),
seen AS (
    SELECT kind, m.name AS field_name,
        CASE
            WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(m.type)
            WHEN regexp_full_match(m.text, '-?\d+') THEN 'integer'
            ELSE 'number'
        END AS json_type,
        count(*) AS line_count, count(DISTINCT workflow) AS run_count,
        timezone('UTC', min(ingested_at)) AS first_seen_at
    FROM (SELECT *, unnest(members) AS m FROM {{line_fields}})
    GROUP BY ALL
)
SELECT seen.*,
    CASE
        WHEN expected IS NULL THEN 'unknown_field'
        WHEN json_type IN ('null', expected) THEN 'none'
        ELSE 'wrong_type'
    END AS drift
FROM seen LEFT JOIN declared USING (kind, field_name)
