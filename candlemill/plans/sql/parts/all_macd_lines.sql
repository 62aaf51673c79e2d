WITH bars AS (${current_bars}) SELECT * FROM (${macd_lines})
