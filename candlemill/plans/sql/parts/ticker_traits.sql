-- The points that ticker_behaviour_clusters groups.
WITH moves AS (
    SELECT ticker, avg(clipped) AS mean_return, stddev_samp(clipped) AS volatility
    FROM (SELECT ticker, least(greatest(simple_return, -0.1), 0.1) AS clipped FROM (${returns}))
    GROUP BY ticker HAVING count(*) >= 60
), activity AS (
    SELECT ticker, avg(ln(1 + greatest(volume, 0))) AS log_volume
    FROM (${priced_bars}) GROUP BY ticker
)
SELECT * FROM moves JOIN activity USING (ticker)
