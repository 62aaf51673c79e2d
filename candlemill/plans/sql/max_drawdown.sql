WITH falls AS (
    SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
           1 - close / peak AS drawdown
    FROM (${priced_bars})
), deepest AS (
    SELECT ticker, max(drawdown) AS max_drawdown FROM falls GROUP BY ticker
), troughs AS (
    SELECT ticker, min(date) AS trough_date, arg_min(peak, date) AS level
    FROM falls JOIN deepest USING (ticker)
    WHERE max_drawdown > 1e-9 AND max_drawdown - drawdown <= 1e-9
    GROUP BY ticker
)
SELECT ticker, max_drawdown,
       max(date) FILTER (date < trough_date AND abs(close - level) <= 1e-9) AS peak_date,
       trough_date,
       min(date) FILTER (date > trough_date AND level - close <= 1e-9) AS recovery_date
FROM falls JOIN deepest USING (ticker) LEFT JOIN troughs USING (ticker)
GROUP BY ticker, max_drawdown, trough_date
