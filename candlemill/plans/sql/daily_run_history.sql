WITH RECURSIVE schedule(step, run_day) AS (
    VALUES (1, DATE '2025-09-12'), (2, DATE '2025-09-13'), (3, DATE '2025-09-15'),
           (4, DATE '2025-11-28'), (5, DATE '2025-12-31')
), bars AS (
    SELECT * FROM (${current_bars}) WHERE ticker IN (SELECT ticker FROM listings)
), runs AS (
    SELECT 0 AS step, NULL::DATE AS run_day, NULL::DATE AS mark_before, 0::BIGINT AS rows_staged,
           0::BIGINT AS tickers_staged, '' AS status, NULL::DATE AS mark_after
    UNION ALL
    SELECT schedule.step, schedule.run_day, runs.mark_after, count(ticker), count(DISTINCT ticker),
           CASE WHEN count(ticker) = 0 THEN 'empty' WHEN min(close) <= 0 THEN 'rejected'
                ELSE 'loaded' END,
           CASE WHEN min(close) > 0 THEN max(date) ELSE runs.mark_after END
    FROM runs JOIN schedule ON schedule.step = runs.step + 1
    LEFT JOIN bars ON date <= schedule.run_day
                  AND date >= coalesce(runs.mark_after + 1, schedule.run_day - INTERVAL 2 YEAR)
    GROUP BY schedule.step, schedule.run_day, runs.mark_after
)
SELECT run_day, mark_before, rows_staged, tickers_staged, status,
       if(status = 'loaded', rows_staged, 0) AS rows_loaded, mark_after
FROM runs WHERE step > 0
