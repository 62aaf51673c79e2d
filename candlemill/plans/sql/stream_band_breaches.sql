SELECT tick_id, trades.ticker, traded_at, price, date AS band_date,
       if(price > bollinger_upper, 'above', 'below') AS side,
       if(price > bollinger_upper, bollinger_upper, bollinger_lower) AS band
FROM (${trades}) trades
ASOF JOIN (${chart_bollinger}) bands ON trades.ticker = bands.ticker AND traded_at::DATE > date
WHERE price - bollinger_upper > 1e-9 OR bollinger_lower - price > 1e-9
