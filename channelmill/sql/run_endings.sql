SELECT * FROM {{log_records}}
WHERE correlation_id IS NOT NULL AND service = 'workflow' AND message IN ('succeeded', 'job failed', 'crawl failed')
QUALIFY row_number() OVER (PARTITION BY correlation_id ORDER BY logged_at DESC, log_id DESC) = 1
