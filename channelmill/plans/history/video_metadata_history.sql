WITH openings AS (
    SELECT video_id, title, tags, ingested_at, row_number() OVER history AS place,
        count(*) OVER (PARTITION BY video_id) AS places
    FROM {{video_snapshots}}
    WINDOW history AS (PARTITION BY video_id ORDER BY ingested_at, workflow)
    QUALIFY place = 1 OR title IS DISTINCT FROM lag(title) OVER history OR tags IS DISTINCT FROM lag(tags) OVER history
)
SELECT video_id, (row_number() OVER versions)::INT AS version_no, title, tags, ingested_at AS valid_from,
    lead(ingested_at) OVER versions AS valid_to, coalesce(lead(place) OVER versions, places + 1) - place AS snapshots
FROM openings
WINDOW versions AS (PARTITION BY video_id ORDER BY place)
