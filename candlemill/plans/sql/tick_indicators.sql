-- Each trade stands in for a bar, with its place in the series as the date.
WITH bars AS (
    SELECT tick_id, ticker,
           row_number() OVER (PARTITION BY ticker ORDER BY traded_at, tick_id) AS date,
           price AS open, price AS high, price AS low, price AS close, shares AS volume
    FROM (${trades})
)
SELECT tick_id, ticker, bars.close AS price, sma_20, sma_200, rsi, macd, signal_line
FROM bars JOIN (${features}) computed USING (ticker, date)
