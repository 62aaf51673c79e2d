WITH sides AS (
    SELECT *, macd - signal_line AS gap,
           lag(gap) OVER (PARTITION BY ticker ORDER BY date) AS gap_before,
           CASE WHEN gap > 1e-9 AND gap_before <= 1e-9 THEN 'bullish'
                WHEN gap < -1e-9 AND gap_before >= -1e-9 THEN 'bearish' END AS direction
    FROM (${all_macd_lines})
)
SELECT ticker, date, direction, macd, signal_line,
       n - lag(n) OVER (PARTITION BY ticker ORDER BY date) AS bars_since_previous
FROM sides WHERE direction IS NOT NULL
