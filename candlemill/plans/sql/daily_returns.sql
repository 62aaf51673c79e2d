SELECT ticker, date, close, previous_close, price_change, simple_return, gain, loss
FROM (${all_rolling_features})
