WITH marks AS (SELECT ticker, max(date) AS ticker_mark FROM (${current_bars}) GROUP BY ticker),
tickers AS (
    SELECT ticker, listings.ticker IS NOT NULL AS in_universe, ticker_mark,
           max(ticker_mark) OVER () AS global_mark, delisted_on
    FROM marks FULL JOIN listings USING (ticker)
), counted AS (
    SELECT *, CASE WHEN ticker_mark IS NOT NULL THEN (
        SELECT count(*) FROM market_calendar
        WHERE is_open AND date > ticker_mark AND date <= global_mark
    ) END AS sessions_behind
    FROM tickers
)
SELECT * EXCLUDE (delisted_on),
       CASE WHEN ticker_mark IS NULL THEN 'no_data' WHEN sessions_behind = 0 THEN 'current'
            WHEN delisted_on <= global_mark THEN 'delisted' ELSE 'lagging' END AS status
FROM counted
