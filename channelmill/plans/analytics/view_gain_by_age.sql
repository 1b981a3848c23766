SELECT least(age // 604800000000, 52)::INT AS age_weeks, count(*) AS interval_count,
    count(DISTINCT video_id) AS video_count, try_cast(sum(gain) AS BIGINT) AS views_gained,
    sum(gain) / (sum(span) / 86400e6) AS views_per_day
FROM (
    SELECT video_id, lead(view_count::HUGEINT) OVER history - view_count AS gain,
        lead(epoch_us(ingested_at)) OVER history - epoch_us(ingested_at) AS span,
        epoch_us(ingested_at) - epoch_us(published_at) AS age
    FROM {{video_snapshots}}
    WINDOW history AS (PARTITION BY video_id ORDER BY ingested_at, workflow)
)
WHERE gain >= 0 AND span > 0 AND age >= 0
GROUP BY ALL
