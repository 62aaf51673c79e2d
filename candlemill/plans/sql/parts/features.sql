-- The feature table's columns for "bars".
SELECT ticker, date, open, high, low, rolling.close, volume, sma_20, sma_50, sma_200, volatility_20,
       rsi, macd, signal_line, bollinger_upper, bollinger_lower, vol_ma_20,
       buy_flag, sell_flag, golden_cross, death_cross
FROM (${rolling_features}) rolling JOIN (${macd_lines}) lines USING (ticker, date)
