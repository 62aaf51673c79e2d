WITH runs AS MATERIALIZED (${daily_run_history}), staged AS (
    SELECT run_day, ticker, count(*) AS row_count, count(*) FILTER (close <= 0) AS invalid,
           max(date) FILTER (status = 'loaded') AS newest
    FROM runs JOIN (${current_bars}) feed
      ON date BETWEEN coalesce(mark_before + 1, run_day - INTERVAL 2 YEAR) AND run_day
    GROUP BY ALL
), logged AS (
    SELECT *, count(row_count) OVER so_far AS times_heard, max(newest) OVER so_far AS last_stored
    FROM (SELECT run_day, status, ticker FROM runs, listings) LEFT JOIN staged USING (run_day, ticker)
    WINDOW so_far AS (PARTITION BY ticker ORDER BY run_day)
)
SELECT run_day, ticker, status AS run_status, coalesce(row_count, 0) AS rows_staged,
       coalesce(invalid, 0) AS invalid_closes, if(status = 'loaded', rows_staged, 0) AS rows_loaded,
       last_stored,
       (count(*) FILTER (row_count IS NULL AND status <> 'empty')
            OVER (PARTITION BY ticker, times_heard ORDER BY run_day))::INT AS silent_runs
FROM logged
