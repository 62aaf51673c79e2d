SELECT *, max(date) OVER () AS mark
FROM (
    SELECT * FROM (${feature_build})
    WHERE date IN (DATE '2025-09-12', DATE '2025-09-15') AND ticker IN (SELECT ticker FROM listings)
    QUALIFY min(close) OVER (PARTITION BY date) > 0
)
