-- All features of "bars" but MACD, with the intermediate values.
WITH changes AS (
    SELECT ticker, date, open, high, low, close, volume,
           row_number() OVER series AS n,
           lag(close) OVER series AS previous_close,
           close - previous_close AS price_change,
           close / nullif(previous_close, 0) - 1 AS simple_return,
           CASE WHEN price_change > 0 THEN price_change ELSE 0 END AS gain,
           CASE WHEN price_change < 0 THEN -price_change ELSE 0 END AS loss
    FROM bars
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), frames AS (
    SELECT *,
           CASE WHEN n >= 20 THEN avg(close) OVER last_20 END AS sma_20,
           CASE WHEN n >= 50 THEN avg(close) OVER last_50 END AS sma_50,
           CASE WHEN n >= 200 THEN avg(close) OVER last_200 END AS sma_200,
           CASE WHEN n >= 20 THEN avg(volume) OVER last_20 END AS vol_ma_20,
           CASE WHEN n >= 50 THEN avg(volume) OVER last_50 END AS vol_ma_50,
           CASE WHEN n >= 20 THEN stddev_samp(close) OVER last_20 END AS close_deviation_20,
           CASE WHEN count(simple_return) OVER last_20 = 20
                THEN stddev_samp(simple_return) OVER last_20 END AS volatility_20,
           CASE WHEN n >= 14 THEN avg(gain) OVER last_14 END AS mean_gain,
           CASE WHEN n >= 14 THEN avg(loss) OVER last_14 END AS mean_loss
    FROM changes
    WINDOW last_14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING),
           last_20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
           last_50 AS (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING),
           last_200 AS (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING)
)
SELECT *,
       sma_20 + 2 * close_deviation_20 AS bollinger_upper,
       sma_20 - 2 * close_deviation_20 AS bollinger_lower,
       CASE WHEN vol_ma_20 > 0 THEN volume / vol_ma_20 END AS relative_volume,
       CASE WHEN mean_gain > 1e-9 OR mean_loss > 1e-9
            THEN 100 * mean_gain / (mean_gain + mean_loss) END AS rsi,
       coalesce(sma_20 - sma_50 > 1e-9 AND 30 - rsi > 1e-9, false) AS buy_flag,
       coalesce(sma_50 - sma_20 > 1e-9 AND rsi - 70 > 1e-9, false) AS sell_flag,
       coalesce(sma_50 - sma_200 > 1e-9 AND lag(sma_50 - sma_200) OVER series <= 1e-9, false)
           AS golden_cross,
       coalesce(sma_200 - sma_50 > 1e-9 AND lag(sma_200 - sma_50) OVER series <= 1e-9, false)
           AS death_cross
FROM frames
WINDOW series AS (PARTITION BY ticker ORDER BY date)
