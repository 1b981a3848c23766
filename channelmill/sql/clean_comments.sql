SELECT * FROM {{usable_comments}}
QUALIFY row_number() OVER (PARTITION BY channel, workflow, comment_id ORDER BY published_at DESC, line_no DESC) = 1
