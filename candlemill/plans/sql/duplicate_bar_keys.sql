SELECT ticker, date, count(*) AS deliveries,
       count(DISTINCT (open, high, low, close, volume)) AS variants, variants > 1 AS conflicting,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM daily_bars WHERE date IS NOT NULL
GROUP BY ticker, date
HAVING deliveries > 1
