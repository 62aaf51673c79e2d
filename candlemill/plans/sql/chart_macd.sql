SELECT ticker, date, macd, signal_line FROM (${all_macd_lines})
