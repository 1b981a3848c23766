WITH checked AS (SELECT * FROM {{clean_records}})
SELECT channel, workflow AS correlation_id, kind AS data_frame,
    rule_type || ' "' || column_name || '"' || if(rule_type = 'Completeness', ' >= 0.90', '') AS rule_type,
    'FATAL' AS log_level, outcome AS rule_outcome, 'DQ Rule Failed. Data will NOT be committed.' AS message, metric,
    kind_no = min(kind_no) OVER (PARTITION BY channel, workflow) AS stops_run, failure_reason
FROM {{rule_outcomes}}
WHERE outcome = 'Failed'
