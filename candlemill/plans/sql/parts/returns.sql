SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS simple_return
FROM (${priced_bars})
QUALIFY simple_return IS NOT NULL
