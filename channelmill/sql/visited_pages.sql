WITH RECURSIVE pages AS (SELECT * FROM {{current_playlist_pages}} WHERE reason IS NULL),
walk AS (
    SELECT workflow, playlist_id, ids, next_page_token, 1 AS page_no, []::VARCHAR[] AS seen
    FROM pages
    WHERE page_token IS NULL
    UNION ALL
    SELECT p.workflow, p.playlist_id, p.ids, p.next_page_token, w.page_no + 1, list_append(w.seen, p.page_token)
    FROM walk w JOIN pages p ON p.workflow = w.workflow AND p.page_token = w.next_page_token
    WHERE w.next_page_token <> '' AND NOT list_contains(w.seen, p.page_token)
)
SELECT * FROM walk
