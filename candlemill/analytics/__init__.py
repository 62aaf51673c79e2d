"""Reports over bars and features: audits, chart data, risk, backtests and market summaries."""
