SELECT workflow, row_number() OVER (PARTITION BY workflow ORDER BY page_no, item_no) AS list_no, playlist_id,
    page_no, item_no::INT AS item_no, video_id
FROM (SELECT *, unnest(ids) AS video_id, generate_subscripts(ids, 1) AS item_no FROM {{visited_pages}})
