WITH first_load AS (${first_run_load}),
run AS (SELECT DATE '2025-11-28' AS run_day, max(date) AS mark FROM first_load)
SELECT * FROM first_load UNION ALL SELECT * FROM (${loaded_batch})
