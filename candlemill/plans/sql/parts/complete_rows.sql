-- Deliveries with a date and five finite values. More conditions may follow.
SELECT * FROM daily_bars
WHERE date IS NOT NULL AND volume IS NOT NULL
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
