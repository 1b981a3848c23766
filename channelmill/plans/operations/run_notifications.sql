SELECT correlation_id, logged_at AS ended_at, if(message = 'succeeded', 'SUCCESS', 'FAILED') AS status,
    CASE
        WHEN message = 'succeeded' THEN 'ETL Pipeline SUCCESS ID: ' || correlation_id
        ELSE concat('ETL Pipeline FAILED for ID: ', correlation_id, '. Error: ', cause)
    END AS message
FROM {{run_endings}}
