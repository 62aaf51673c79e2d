SELECT DISTINCT list_id, ticker, date, signal, close
FROM (${watchlist_entries}) named JOIN (${signal_events}) events USING (ticker)
