WITH checked AS (SELECT * FROM {{clean_records}})
SELECT channel, workflow, bool_and(outcome = 'Passed') AS passed, count(*) FILTER (outcome = 'Failed') AS failed_rules,
    first(kind ORDER BY kind_no) FILTER (outcome = 'Failed') AS first_failed_kind,
    max(metric) FILTER (kind = 'channel' AND column_name = 'published_at') AS channel_time_completeness
FROM {{rule_outcomes}}
GROUP BY ALL
