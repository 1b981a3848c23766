SELECT * FROM {{typed_comments}} WHERE comment_id IS NOT NULL AND published_at IS NOT NULL
