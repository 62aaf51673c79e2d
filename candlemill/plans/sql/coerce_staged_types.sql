WITH lines AS (
    SELECT *, list_count([date, open, high, low, close, volume]) AS filled FROM staged_bars
)
SELECT line_id, batch_id, ticker, date, open, high, low, close, volume,
       (filled - list_count([date]) - list_count([open, high, low, close, volume]))::INT
           AS failed_fields
FROM (${typed_lines})
