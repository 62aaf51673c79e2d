WITH known_then AS (
    WITH bars AS (${early_bars}) SELECT ticker, date, signal FROM (${signals_of_bars})
), known_now AS (
    SELECT ticker, date, signal FROM (${signal_events})
), changes AS (
    SELECT *, 'withdrawn' AS change FROM (SELECT * FROM known_then EXCEPT SELECT * FROM known_now)
    UNION ALL
    SELECT *, 'missed' FROM (SELECT * FROM known_now EXCEPT SELECT * FROM known_then)
)
SELECT * FROM changes WHERE date <= DATE '2025-09-12'
