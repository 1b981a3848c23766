-- Each non-blank line with its members as a list of name, JSON type and text; null if it is broken.
SELECT * EXCLUDE (object),
    list_transform(json_keys(object), lambda name: {
        'name': name,
        'type': json_type(object, '/' || replace(replace(name, '~', '~0'), '/', '~1')),
        'text': json_extract_string(object, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
    }) AS members
FROM (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS object
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
)
