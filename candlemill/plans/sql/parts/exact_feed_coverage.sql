-- The true counts behind approx_feed_coverage.
WITH dated AS (
    SELECT ticker, date, date_trunc('month', fetched_at)::DATE AS fetch_month
    FROM daily_bars WHERE date IS NOT NULL
)
SELECT fetch_month, count(*) AS deliveries, count(DISTINCT ticker) AS tickers,
       count(DISTINCT (ticker, date)) AS bars,
       (SELECT count(DISTINCT (ticker, date)) FROM dated past
        WHERE past.fetch_month <= dated.fetch_month) AS bars_so_far
FROM dated GROUP BY fetch_month
