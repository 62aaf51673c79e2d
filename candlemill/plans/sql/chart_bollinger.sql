SELECT ticker, date, close, sma_20, bollinger_upper, bollinger_lower FROM (${all_rolling_features})
