WITH held AS (SELECT * FROM {{current_playlist_pages}}),
walks AS (
    SELECT workflow, count(*) AS visited, sum(len(ids))::BIGINT AS listed,
        nullif(last(next_page_token ORDER BY page_no), '') AS needed
    FROM {{visited_pages}}
    GROUP BY ALL
)
SELECT r.workflow,
    CASE
        WHEN visited > 0 AND needed IS NULL THEN 'complete'
        WHEN p.workflow IS NULL THEN 'missing_page'
        WHEN p.reason IS NOT NULL THEN 'faulty_page'
        ELSE 'loop'
    END AS ending,
    needed AS stop_token, pages_held, coalesce(visited, 0) AS pages_visited, coalesce(listed, 0) AS videos_listed
FROM (SELECT workflow, count(*) AS pages_held FROM held GROUP BY ALL) r
LEFT JOIN walks w ON w.workflow = r.workflow
LEFT JOIN held p ON p.workflow = r.workflow AND p.page_token IS NOT DISTINCT FROM needed
