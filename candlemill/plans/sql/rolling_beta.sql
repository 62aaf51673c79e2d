WITH bars AS (${priced_bars}), pairs AS (
    SELECT stock.ticker, date,
           stock.close / lag(stock.close) OVER series - 1 AS own,
           market.close / lag(market.close) OVER series - 1 AS general
    FROM bars stock JOIN bars market USING (date)
    WHERE stock.ticker <> 'ZZINDEX' AND market.ticker = 'ZZINDEX'
    WINDOW series AS (PARTITION BY stock.ticker ORDER BY date)
)
SELECT ticker, date,
       CASE WHEN count(own) OVER recent = 60
             AND max(general) OVER recent - min(general) OVER recent > 1e-9
            THEN covar_samp(own, general) OVER recent / var_samp(general) OVER recent END AS beta,
       CASE WHEN beta IS NOT NULL AND max(own) OVER recent - min(own) OVER recent > 1e-9
            THEN corr(own, general) OVER recent END AS correlation
FROM pairs
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
