-- The rows that forest_next_day_direction scores.
SELECT ticker, date, if(lead(date) OVER series <= DATE '2025-09-12', 'train', 'test') AS subset,
       lead(close) OVER series > close AS went_up
FROM (${all_rolling_features})
WINDOW series AS (PARTITION BY ticker ORDER BY date)
QUALIFY close > 0 AND went_up IS NOT NULL AND simple_return + rsi + volatility_20 IS NOT NULL
