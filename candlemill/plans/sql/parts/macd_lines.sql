-- Both exponential averages, MACD and its signal line over "bars", one bar after the other.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM bars
), steps AS (
    SELECT ticker, date, close, n, close AS ema_12, close AS ema_26, 0e0 AS signal_line
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT ticker, date, close, n, ema_12, ema_26,
           signal_line + (ema_12 - ema_26 - signal_line) * 2 / 10
    FROM (
        SELECT bar.*, steps.signal_line,
               steps.ema_12 + (bar.close - steps.ema_12) * 2 / 13 AS ema_12,
               steps.ema_26 + (bar.close - steps.ema_26) * 2 / 27 AS ema_26
        FROM steps JOIN numbered bar ON bar.ticker = steps.ticker AND bar.n = steps.n + 1
    )
)
SELECT *, ema_12 - ema_26 AS macd FROM steps
