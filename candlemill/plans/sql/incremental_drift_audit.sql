WITH short AS (
    WITH bars AS (SELECT * FROM (${current_bars}) WHERE date >= DATE '2024-09-12')
    SELECT *, date > DATE '2025-09-12' AS is_new FROM (${features})
)
SELECT ticker, count(*) FILTER (is_new) AS new_rows, count(*) FILTER (NOT is_new) AS lookback_bars,
       count(*) FILTER (is_new AND short.sma_200 IS NULL AND whole.sma_200 IS NOT NULL)
           AS lost_sma_200,
       count(*) FILTER (is_new AND abs(short.macd - whole.macd) > 1e-6) AS macd_drift_rows,
       count(*) FILTER (is_new AND
           (short.buy_flag, short.sell_flag, short.golden_cross, short.death_cross)
           <> (whole.buy_flag, whole.sell_flag, whole.golden_cross, whole.death_cross)
       ) AS flag_drift_rows
FROM short JOIN (${feature_build}) whole USING (ticker, date)
GROUP BY ticker
HAVING new_rows > 0
