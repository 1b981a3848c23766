SELECT * EXCLUDE (line_no, line_text, texts, counts, broken, record_id, published) FROM {{typed_lines}}
