-- The text published_at as a UTC time, or null if it is not readable.
CASE
    WHEN trim(published_at, ' ') LIKE '0000%' THEN NULL
    WHEN regexp_full_match(trim(published_at, ' '), '\d{4}(-\d\d){0,2}')
        THEN try_cast(left(trim(published_at, ' ') || '-01-01', 10) AS TIMESTAMP)
    WHEN regexp_full_match(
        trim(published_at, ' '), '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?'
    )
        THEN timezone('UTC', try_cast(
            trim(published_at, ' ') || if(regexp_matches(published_at, '(Z|[+-]\d\d:\d\d) *$'), '', 'Z') AS TIMESTAMPTZ
        ))
END
