SELECT correlation_id, event_id, event_time, detail.artist_name_slug AS artist_name_slug,
    detail.input_keys[1] AS input_path_channel, detail.input_keys[2] AS input_path_video,
    detail.input_keys[3] AS input_path_comment, detail.processed_base_path AS processed_base_path,
    detail.report_base_path AS report_base_path
FROM {{completions}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY correlation_id ORDER BY event_time, event_id) = 1
