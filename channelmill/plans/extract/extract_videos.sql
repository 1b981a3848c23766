SELECT * EXCLUDE (response_id, item_no) FROM {{extracted_videos}}
