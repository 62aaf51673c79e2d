SELECT ticker, date, close, median(close) OVER around AS median_close, close / median_close AS ratio
FROM (${priced_bars})
WINDOW around AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
QUALIFY ratio > 2 + 1e-9 OR ratio < 0.5 - 1e-9
