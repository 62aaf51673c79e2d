WITH listed AS (
    SELECT moves.*, coalesce(sector, 'Unknown') AS sector, coalesce(venue, 'Unknown') AS venue
    FROM (${returns}) moves JOIN listings USING (ticker)
), levels AS (
    SELECT 'venue' AS grain, * FROM listed
    UNION ALL SELECT 'sector', * REPLACE ('All' AS venue) FROM listed
    UNION ALL SELECT 'market', * REPLACE ('All' AS sector, 'All' AS venue) FROM listed
)
SELECT date_trunc('month', date)::DATE AS month_start, grain, sector, venue,
       count(DISTINCT ticker) AS tickers, count(*) AS bar_count, avg(simple_return) AS mean_return,
       sum(close * volume) AS turnover
FROM levels GROUP BY month_start, grain, sector, venue
