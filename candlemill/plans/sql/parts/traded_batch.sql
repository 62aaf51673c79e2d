-- The rows that a run on prices as traded loads, given "run" with its run_day and mark.
WITH seen AS (
    SELECT unadjusted_bars.* FROM unadjusted_bars, run WHERE fetched_at::DATE <= run_day
), closes AS (
    SELECT ticker, date, close FROM seen WHERE date IS NOT NULL AND isfinite(close) AND close > 0
    ${latest_delivery}
), actions AS (
    SELECT DISTINCT corporate_actions.* FROM corporate_actions, run
    WHERE ex_date <= run_day AND isfinite(amount) AND amount > 0
), ratios AS (
    SELECT actions.ticker, ex_date,
           CASE kind WHEN 'split' THEN 1 / amount
                     WHEN 'dividend' THEN 1 - amount / close END AS ratio
    FROM actions ASOF LEFT JOIN closes ON actions.ticker = closes.ticker AND ex_date > date
), traded AS (
    SELECT * FROM seen
    WHERE date IS NOT NULL AND volume IS NOT NULL AND close <> 0 AND isfinite(adj_close)
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    ${latest_delivery}
), scaled AS (
    SELECT *, adj_close / close AS provided, coalesce((
        SELECT product(ratio) FROM ratios
        WHERE ratios.ticker = traded.ticker AND ex_date > fetched_at::DATE AND ratio > 0
    ), 1) AS since
    FROM traded
), bars AS (
    SELECT ticker, date, open * provided * since AS open, high * provided * since AS high,
           low * provided * since AS low, adj_close * since AS close, volume
    FROM scaled, run
    WHERE ticker IN (SELECT ticker FROM listings)
      AND date BETWEEN coalesce(mark - 365, run_day - INTERVAL 2 YEAR) AND run_day
)
SELECT batch.* FROM (${features}) batch, run WHERE mark IS NULL OR date > mark
QUALIFY min(close) OVER () > 0
