SELECT DISTINCT event_id, timezone('UTC', event_time) AS event_time, detail, detail.correlation_id AS correlation_id,
    CASE
        WHEN detail IS NULL THEN 'no_detail'
        WHEN detail.correlation_id IS NULL THEN 'no_correlation_id'
        WHEN detail.input_keys[1] IS NULL OR detail.input_keys[2] IS NULL OR detail.input_keys[3] IS NULL
            THEN 'bad_input_keys'
        WHEN detail.processed_base_path IS NULL OR detail.report_base_path IS NULL THEN 'no_path'
        WHEN detail.artist_name_slug IS NULL THEN 'no_slug'
    END AS reason
FROM bus_events
WHERE source = 'my-scraper' AND detail_type = 'ScrapingCompleted'
