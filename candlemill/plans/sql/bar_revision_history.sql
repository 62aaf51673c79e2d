WITH starts AS (
    ${complete_rows}
    QUALIFY (open, high, low, close, volume) IS DISTINCT FROM lag((open, high, low, close, volume))
        OVER (PARTITION BY ticker, date ORDER BY fetched_at, bar_id)
)
SELECT ticker, date, row_number() OVER deliveries AS version, open, high, low, close, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER deliveries AS valid_to
FROM starts
WINDOW deliveries AS (PARTITION BY ticker, date ORDER BY fetched_at, bar_id)
