-- Every account on every date, valued from its last trade and its last close.
WITH priced AS (SELECT ticker, date, close FROM (${current_bars}) WHERE close > 0),
positions AS (
    SELECT *, coalesce(product(exit_close / entry_close) OVER (
        PARTITION BY ticker ORDER BY entry_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS stake
    FROM (${signal_round_trips})
), grid AS (
    SELECT * FROM (SELECT ticker, arg_min(close, date) AS first_close FROM priced GROUP BY ticker),
                  (SELECT DISTINCT date FROM priced)
), accounts AS (
    SELECT grid.date, entry_date IS NOT NULL AND coalesce(exit_date > grid.date, true) AS is_open,
           coalesce(stake * if(is_open, close, exit_close) / entry_close, 1) AS worth,
           coalesce(close / first_close, 1) AS held
    FROM grid
    ASOF LEFT JOIN priced ON grid.ticker = priced.ticker AND grid.date >= priced.date
    ASOF LEFT JOIN positions ON grid.ticker = positions.ticker AND grid.date >= entry_date
), totals AS (
    SELECT date, count(*) FILTER (is_open) AS open_positions, avg(worth) AS equity,
           sum(if(is_open, worth, 0)) / sum(worth) AS invested_share, avg(held) AS hold_equity
    FROM accounts GROUP BY date
)
SELECT date, open_positions, equity, invested_share,
       coalesce(equity / lag(equity) OVER (ORDER BY date) - 1, 0) AS daily_return,
       1 - equity / max(equity) OVER (ORDER BY date) AS drawdown, hold_equity
FROM totals
