SELECT * FROM {{typed_lines}}
WHERE record_id IS NOT NULL AND (published IS NOT NULL OR kind = 'channel')
QUALIFY row_number() OVER (
    PARTITION BY kind, channel, workflow, record_id ORDER BY published DESC NULLS LAST, line_no DESC
) = 1
