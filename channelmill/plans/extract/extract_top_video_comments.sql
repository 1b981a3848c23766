SELECT * FROM {{extracted_comments}}
