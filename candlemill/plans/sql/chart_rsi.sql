SELECT ticker, date, rsi FROM (${all_rolling_features})
