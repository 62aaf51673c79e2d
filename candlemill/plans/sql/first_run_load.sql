WITH run AS (SELECT DATE '2025-09-12' AS run_day, NULL::DATE AS mark) ${loaded_batch}
