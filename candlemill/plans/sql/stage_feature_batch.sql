WITH run AS (SELECT DATE '2025-12-31' AS run_day, DATE '2025-09-12' AS mark)
SELECT * FROM (${daily_batch})
