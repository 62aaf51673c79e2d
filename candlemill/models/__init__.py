"""Statistical models over many tickers: co-movement, forecasts, prediction and clustering."""
