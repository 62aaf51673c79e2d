-- The rows that the daily job stages, given "run" with its run_day and mark.
WITH bars AS (
    SELECT feed.* FROM (${current_bars}) feed, run
    WHERE ticker IN (SELECT ticker FROM listings)
      AND date BETWEEN coalesce(mark - 365, run_day - INTERVAL 2 YEAR) AND run_day
)
SELECT batch.* FROM (${features}) batch, run WHERE mark IS NULL OR date > mark
