WITH traded AS (
    SELECT ticker, date, close FROM unadjusted_bars
    WHERE date IS NOT NULL AND isfinite(close) AND close > 0
    ${latest_delivery}
), actions AS (
    SELECT DISTINCT * FROM corporate_actions
    WHERE ex_date IS NOT NULL AND isfinite(amount) AND amount > 0
), steps AS (
    SELECT actions.ticker, ex_date,
           CASE kind WHEN 'split' THEN 1 / amount
                     WHEN 'dividend' THEN 1 - amount / close END AS step
    FROM actions ASOF LEFT JOIN traded ON actions.ticker = traded.ticker AND ex_date > date
)
SELECT traded.ticker, date, close, coalesce(product(step), 1) AS factor,
       close * factor AS adjusted_close
FROM traded LEFT JOIN steps ON steps.ticker = traded.ticker AND ex_date > date AND step > 0
GROUP BY traded.ticker, date, close
