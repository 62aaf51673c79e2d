SELECT ticker, date, close, sma_20, sma_50, sma_200, buy_flag, sell_flag, golden_cross, death_cross
FROM (${all_rolling_features})
WHERE year(date) = 2025 AND ticker IN (SELECT ticker FROM (${watchlist_entries}))
