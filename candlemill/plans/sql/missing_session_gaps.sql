WITH bars AS (${current_bars}),
sessions(date, n) AS (
    SELECT date, row_number() OVER (ORDER BY date) FROM market_calendar WHERE is_open
),
spans AS (SELECT ticker, min(date) AS first_bar, max(date) AS last_bar FROM bars GROUP BY ticker),
expected AS (SELECT * FROM spans JOIN sessions ON date BETWEEN first_bar AND last_bar),
missing AS (
    SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM expected ANTI JOIN bars USING (ticker, date)
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_sessions
FROM missing GROUP BY ticker, run
