WITH considered AS (SELECT * FROM {{completions}})
SELECT event_id, event_time, correlation_id, reason,
    EXISTS (FROM considered sound WHERE sound.reason IS NULL AND sound.correlation_id = e.correlation_id) AS recovered
FROM considered e
WHERE reason IS NOT NULL
