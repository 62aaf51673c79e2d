SELECT ticker, date, signal, close, sma_20, sma_50, rsi
FROM (${signal_events}) WHERE signal IN ('buy', 'sell')
