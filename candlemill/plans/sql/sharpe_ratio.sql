SELECT ticker, year(date)::INT AS calendar_year, count(*) AS return_count,
       avg(simple_return) AS mean_return, stddev_samp(simple_return) AS volatility,
       CASE WHEN volatility > 1e-9 THEN mean_return / volatility * sqrt(252) END AS sharpe
FROM (${returns})
GROUP BY ticker, calendar_year
