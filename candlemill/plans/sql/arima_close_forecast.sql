WITH RECURSIVE changes AS (
    SELECT ticker, date, close, close - lag(close) OVER series AS change,
           lag(close) OVER series - lag(close, 2) OVER series AS earlier
    FROM (${priced_bars})
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), steps AS (
    SELECT ticker, 0 AS horizon,
           if(max(earlier) - min(earlier) > 1e-9, regr_slope(change, earlier), 0) AS phi,
           regr_avgy(change, earlier) - phi * avg(earlier) AS intercept,
           arg_max(change, date) AS step, arg_max(close, date) AS forecast_close
    FROM changes GROUP BY ticker HAVING count(*) >= 30
    UNION ALL
    SELECT ticker, horizon + 1, phi, intercept, intercept + phi * step,
           forecast_close + intercept + phi * step
    FROM steps WHERE horizon < 5
)
SELECT ticker, horizon, intercept, phi, forecast_close FROM steps WHERE horizon > 0
