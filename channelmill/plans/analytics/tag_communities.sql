WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS other
    FROM {{shared_tags}}
    WHERE 10 * videos_both >= videos_a + videos_b - videos_both
),
reach AS (
    SELECT tag, tag AS origin FROM links
    UNION
    SELECT other, origin FROM reach JOIN links USING (tag) WHERE origin < other
)
SELECT tag, community, count(*) OVER (PARTITION BY community) AS community_size, link_count
FROM (SELECT tag, min(origin) AS community FROM reach GROUP BY ALL)
JOIN (SELECT tag, count(*) AS link_count FROM links GROUP BY ALL) USING (tag)
