WITH first_load AS (
    WITH run AS (SELECT DATE '2025-09-12' AS run_day),
    held AS (SELECT ticker, date FROM daily_bars WHERE false),
    visible AS (${early_bars})
    SELECT * FROM (${per_ticker_batch})
),
run AS (SELECT DATE '2025-11-28' AS run_day),
held AS (SELECT * FROM first_load),
visible AS (${complete_rows} AND fetched_at < TIMESTAMP '2025-11-29' ${latest_delivery})
SELECT * FROM held UNION ALL SELECT * FROM (${per_ticker_batch})
