SELECT ticker, date, close, ema_12, ema_26 FROM (${all_macd_lines})
