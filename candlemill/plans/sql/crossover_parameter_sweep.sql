WITH averages AS (
    SELECT ticker, date, close, period,
           CASE WHEN count(*) OVER recent = period THEN avg(close) OVER recent END AS mean
    FROM (SELECT *, unnest([10, 20, 50, 100, 200]) AS period FROM (${priced_bars}))
    WINDOW recent AS (PARTITION BY ticker, period ORDER BY date ROWS period - 1 PRECEDING)
), positions AS (
    SELECT ticker, fast.period AS fast_period, slow.period AS slow_period,
           coalesce(fast.mean - slow.mean > 1e-9, false) AS is_long,
           lag(is_long, 1, false) OVER series AS is_held,
           fast.close / lag(fast.close) OVER series AS step
    FROM averages fast JOIN averages slow USING (ticker, date)
    WHERE fast.period <= 50 AND slow.period >= 50 AND fast.period < slow.period
    WINDOW series AS (PARTITION BY ticker, fast.period, slow.period ORDER BY date)
), results AS (
    SELECT ticker, fast_period, slow_period, count(*) FILTER (is_long AND NOT is_held) AS entries,
           count(*) FILTER (is_held) AS bars_held, product(if(is_held, step, 1)) AS growth
    FROM positions GROUP BY ticker, fast_period, slow_period
), best AS (SELECT ticker, max(growth) AS top FROM results GROUP BY ticker)
SELECT results.*,
       row_number() OVER (
           PARTITION BY ticker ORDER BY top - growth > 1e-9, fast_period, slow_period
       ) = 1 AS is_best
FROM results JOIN best USING (ticker)
