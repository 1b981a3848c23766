WITH checked AS (SELECT * FROM {{landed_records}})
SELECT * EXCLUDE (kind_no) FROM {{rule_outcomes}}
