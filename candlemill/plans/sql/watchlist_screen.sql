WITH latest AS (
    SELECT ticker, date, close, sma_200, rsi, macd,
           max(date) FILTER (buy_flag) OVER history AS last_buy,
           max(date) FILTER (sell_flag) OVER history AS last_sell,
           max(date) FILTER (golden_cross) OVER history AS last_golden,
           max(date) FILTER (death_cross) OVER history AS last_death
    FROM (${feature_build})
    WINDOW history AS (PARTITION BY ticker)
    QUALIFY date = max(date) OVER history
)
SELECT * FROM (SELECT DISTINCT list_id, ticker FROM (${watchlist_entries})) named
LEFT JOIN latest USING (ticker)
