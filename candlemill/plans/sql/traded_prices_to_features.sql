WITH first_load AS (
    WITH run AS (SELECT DATE '2025-10-31' AS run_day, NULL::DATE AS mark)
    SELECT * FROM (${traded_batch})
), run AS (SELECT DATE '2025-12-31' AS run_day, max(date) AS mark FROM first_load)
SELECT * FROM first_load UNION ALL SELECT * FROM (${traded_batch})
