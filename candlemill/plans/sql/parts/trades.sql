SELECT DISTINCT * FROM trade_ticks WHERE isfinite(price) AND price > 0 AND shares > 0
