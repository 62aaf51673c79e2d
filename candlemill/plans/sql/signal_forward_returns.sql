WITH signals AS (SELECT unnest(['buy', 'sell', 'golden', 'death', 'all']) AS signal),
grid AS (SELECT signal, unnest([1, 5, 20]) AS horizon FROM signals),
bars AS (SELECT ticker, n, close FROM (${all_rolling_features}) WHERE close > 0),
events AS (
    SELECT ticker, n, close, signal FROM (${signal_events}) WHERE close > 0
    UNION ALL SELECT *, 'all' FROM bars
), outcomes AS (
    SELECT signal, horizon, later.close / events.close - 1 AS outcome
    FROM events JOIN grid USING (signal)
    JOIN bars later ON later.ticker = events.ticker AND later.n = events.n + horizon
)
SELECT signal, horizon, count(outcome) AS event_count, avg(outcome) AS mean_return,
       median(outcome) AS median_return, avg((outcome > 1e-9)::INT) AS up_share
FROM grid LEFT JOIN outcomes USING (signal, horizon)
GROUP BY signal, horizon
