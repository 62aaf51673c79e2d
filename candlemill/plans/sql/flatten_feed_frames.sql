WITH cells AS (
    SELECT row_id, bar_time::DATE AS date, generate_subscripts(cells, 1) AS place,
           unnest(cells, recursive := true)
    FROM feed_frames
), last_cells AS (
    SELECT row_id, ticker, date, lower(field) AS name, if(isfinite(amount), amount, NULL) AS number
    FROM cells
    WHERE ticker IS NOT NULL AND name IN ('open', 'high', 'low', 'close', 'volume')
    QUALIFY place = max(place) OVER (PARTITION BY row_id, ticker, name)
), flat AS (
    SELECT row_id, ticker, date,
           max(number) FILTER (name = 'open') AS open, max(number) FILTER (name = 'high') AS high,
           max(number) FILTER (name = 'low') AS low, max(number) FILTER (name = 'close') AS close,
           max(try_cast(number AS BIGINT)) FILTER (name = 'volume' AND number = floor(number))
               AS volume
    FROM last_cells GROUP BY row_id, ticker, date
)
SELECT *, date IS NOT NULL AND (open + high + low + close + volume) IS NOT NULL AS complete
FROM flat
