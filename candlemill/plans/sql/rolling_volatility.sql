SELECT ticker, date, volatility_20, close_deviation_20 FROM (${all_rolling_features})
