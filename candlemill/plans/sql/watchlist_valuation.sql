WITH holdings AS (
    SELECT list_id, ticker, shares,
           unnest((SELECT list(date) FROM market_calendar WHERE is_open)) AS date
    FROM (${watchlist_entries}) WHERE shares IS NOT NULL
)
SELECT list_id, date, count(close) AS priced, count(*) - count(close) AS unpriced,
       coalesce(sum(shares * close), 0) AS market_value
FROM holdings ASOF LEFT JOIN (${priced_bars}) bars USING (ticker, date)
GROUP BY list_id, date
