-- The rows of "lines" with their six text fields typed.
WITH numbers AS (
    SELECT *, left(trim(date, ' '), 10) AS day_text, trim(volume, ' ') AS volume_text,
           [CASE WHEN field SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
                  AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
            FOR field IN [open, high, low, close, volume]] AS number
    FROM lines
)
SELECT * EXCLUDE (day_text, volume_text, number) REPLACE (
    CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day_text >= '0001'
         THEN try_cast(day_text AS DATE) END AS date,
    number[1] AS open, number[2] AS high, number[3] AS low, number[4] AS close,
    CASE WHEN regexp_full_match(volume_text, '[+-]?[0-9]+') THEN try_cast(volume_text AS BIGINT)
         WHEN number[5] = floor(number[5]) THEN try_cast(number[5] AS BIGINT) END AS volume
)
FROM numbers
