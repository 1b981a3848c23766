WITH parts AS (
    SELECT video_id, duration, total_seconds,
        regexp_extract(
            duration,
            '^P(?:(\d+)W|(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?)$',
            ['w', 'd', 'h', 'm', 's']
        ) AS p
    FROM {{current_videos}}
),
readings AS (
    SELECT video_id, duration, total_seconds,
        CASE WHEN concat(p.w, p.d, p.h, p.m, p.s) <> '' AND duration NOT LIKE '%T' THEN try_cast(
            604800 * try_cast(concat('0', p.w) AS BIGINT)::HUGEINT
            + 86400 * try_cast(concat('0', p.d) AS BIGINT)::HUGEINT
            + 3600 * try_cast(concat('0', p.h) AS BIGINT)::HUGEINT
            + 60 * try_cast(concat('0', p.m) AS BIGINT)::HUGEINT
            + try_cast(concat('0', p.s) AS BIGINT)
            AS BIGINT
        ) END AS strict_seconds
    FROM parts
)
SELECT *, if(strict_seconds IS NULL, 'unreadable', 'misread') AS problem
FROM readings
WHERE strict_seconds IS NULL OR strict_seconds IS DISTINCT FROM total_seconds
