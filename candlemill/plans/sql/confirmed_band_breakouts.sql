SELECT ticker, date,
       CASE WHEN close - bollinger_upper > 1e-9 AND lag(close - bollinger_upper) OVER series <= 1e-9
                THEN 'up'
            WHEN bollinger_lower - close > 1e-9 AND lag(bollinger_lower - close) OVER series <= 1e-9
                THEN 'down' END AS direction,
       close, if(direction = 'up', bollinger_upper, bollinger_lower) AS band, relative_volume
FROM (${all_rolling_features})
WINDOW series AS (PARTITION BY ticker ORDER BY date)
QUALIFY direction IS NOT NULL AND relative_volume - 1.5 > 1e-9
