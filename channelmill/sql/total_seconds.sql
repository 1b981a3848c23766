-- The lenient length of the text duration.
try_cast(
    3600 * coalesce(try_cast(regexp_extract(duration, '(\d+)H', 1) AS BIGINT), 0)::HUGEINT
    + 60 * coalesce(try_cast(regexp_extract(duration, '(\d+)M', 1) AS BIGINT), 0)::HUGEINT
    + coalesce(try_cast(regexp_extract(duration, '(\d+)S', 1) AS BIGINT), 0)
    AS BIGINT
)
