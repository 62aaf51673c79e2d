-- First the trade that each buy flag would open, then the chain of those that really open.
WITH RECURSIVE bars AS (
    SELECT ticker, date, close, buy_flag FROM (${all_rolling_features}) WHERE close > 0
), paths AS (
    SELECT buy.ticker, buy.date AS entry_date, buy.close AS entry_close, bar.date, bar.close,
           max(bar.close) OVER (PARTITION BY buy.ticker, buy.date ORDER BY bar.date) AS peak,
           bar.close - 0.9 * peak <= 1e-9 AS stops
    FROM bars buy JOIN bars bar ON buy.ticker = bar.ticker AND bar.date >= buy.date
    WHERE buy.buy_flag
), possible AS MATERIALIZED (
    SELECT ticker, entry_date, entry_close,
           coalesce(arg_min(peak, date) FILTER (stops), max(peak)) AS peak_close,
           min(date) FILTER (stops) AS exit_date, arg_min(close, date) FILTER (stops) AS exit_close
    FROM paths GROUP BY ticker, entry_date, entry_close
), taken AS (
    SELECT * FROM possible QUALIFY entry_date = min(entry_date) OVER (PARTITION BY ticker)
    UNION ALL
    SELECT possible.* FROM taken
    JOIN possible ON possible.ticker = taken.ticker AND possible.entry_date > taken.exit_date
    QUALIFY possible.entry_date = min(possible.entry_date) OVER (PARTITION BY possible.ticker)
)
SELECT *, exit_close / entry_close - 1 AS trade_return FROM taken
