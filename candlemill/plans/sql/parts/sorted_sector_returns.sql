-- The returns that approx_return_quantiles picks from.
SELECT coalesce(sector, 'Unknown') AS sector, list_sort(list(simple_return)) AS returns
FROM (${returns}) moves LEFT JOIN listings USING (ticker)
GROUP BY ALL
