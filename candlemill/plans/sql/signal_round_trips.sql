-- All buy flags that share their next sell flag belong to one trade, which the first one opens.
WITH bars AS (
    SELECT ticker, date, close, buy_flag, sell_flag,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
    FROM (${all_rolling_features}) WHERE close > 0
), buys AS (SELECT * FROM bars WHERE buy_flag), sells AS (SELECT * FROM bars WHERE sell_flag)
SELECT buys.ticker, buys.date AS entry_date, buys.close AS entry_close, sells.date AS exit_date,
       sells.close AS exit_close, sells.n - buys.n AS bars_held,
       sells.close / buys.close - 1 AS trade_return
FROM buys ASOF LEFT JOIN sells ON buys.ticker = sells.ticker AND buys.n < sells.n
QUALIFY buys.n = min(buys.n) OVER (PARTITION BY buys.ticker, sells.n)
