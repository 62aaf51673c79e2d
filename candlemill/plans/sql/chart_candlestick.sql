SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM (${current_bars}))
GROUP BY ticker, grain, period_start
