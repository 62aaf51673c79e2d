WITH RECURSIVE ranges AS MATERIALIZED (
    SELECT ticker, date, n,
           greatest(high - low, abs(high - previous_close), abs(low - previous_close)) AS true_range
    FROM (${all_rolling_features})
), smoothed AS (
    SELECT ticker, max(n) AS n, avg(true_range) AS atr_14
    FROM ranges WHERE n <= 14 GROUP BY ticker HAVING count(*) = 14
    UNION ALL
    SELECT ranges.ticker, ranges.n, (13 * atr_14 + true_range) / 14
    FROM smoothed JOIN ranges ON ranges.ticker = smoothed.ticker AND ranges.n = smoothed.n + 1
)
SELECT ticker, date, true_range, atr_14 FROM ranges LEFT JOIN smoothed USING (ticker, n)
