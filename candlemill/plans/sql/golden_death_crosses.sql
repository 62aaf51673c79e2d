SELECT ticker, date, signal, close, sma_50, sma_200
FROM (${signal_events}) WHERE signal IN ('golden', 'death')
