SELECT * FROM {{typed_channels}}
WHERE channel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY workflow, channel_id ORDER BY published_at DESC NULLS LAST, line_no DESC) = 1
