-- The rows that a run with a mark per ticker adds to "held", given "run" and its "visible" rows.
WITH marks AS (
    SELECT ticker, max(date) AS mark FROM listings LEFT JOIN held USING (ticker) GROUP BY ticker
), bars AS (
    SELECT visible.* FROM visible JOIN marks USING (ticker), run
    WHERE date BETWEEN coalesce(mark - 365, run_day - INTERVAL 2 YEAR) AND run_day
)
SELECT batch.* FROM (${features}) batch JOIN marks USING (ticker)
WHERE mark IS NULL OR date > mark
QUALIFY min(close) OVER (PARTITION BY ticker) > 0
