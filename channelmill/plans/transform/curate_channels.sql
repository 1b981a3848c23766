SELECT * EXCLUDE (line_no, ingested_at) FROM {{clean_channels}}
