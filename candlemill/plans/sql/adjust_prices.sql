WITH traded AS (
    SELECT *, adj_close / close AS factor FROM unadjusted_bars
    WHERE date IS NOT NULL AND volume IS NOT NULL AND close <> 0 AND isfinite(adj_close)
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    ${latest_delivery}
)
SELECT ticker, date, open * factor AS open, high * factor AS high, low * factor AS low,
       adj_close AS close, volume, factor
FROM traded
