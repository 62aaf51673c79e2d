SELECT fresh.*, if(held.bar_id IS NULL, 'insert', 'update') AS action
FROM (${feature_build}) fresh LEFT JOIN (${early_bars}) held USING (ticker, date)
QUALIFY bool_or(
    (fresh.open, fresh.high, fresh.low, fresh.close, fresh.volume)
    IS DISTINCT FROM (held.open, held.high, held.low, held.close, held.volume)
) OVER (PARTITION BY ticker ORDER BY date)
