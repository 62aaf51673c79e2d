WITH daily AS (
    SELECT date, count(*) AS tickers,
           count(*) FILTER (price_change > 1e-9) AS advancers,
           count(*) FILTER (price_change < -1e-9) AS decliners,
           count(*) FILTER (close - sma_200 > 1e-9) AS above_sma_200,
           count(*) FILTER (30 - rsi > 1e-9) AS oversold,
           count(*) FILTER (rsi - 70 > 1e-9) AS overbought,
           count(*) FILTER (golden_cross) AS golden_crosses,
           count(*) FILTER (death_cross) AS death_crosses
    FROM (${all_rolling_features}) WHERE ticker <> 'ZZINDEX'
    GROUP BY date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM daily
