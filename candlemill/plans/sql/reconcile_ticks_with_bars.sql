WITH trades AS (SELECT *, traded_at::DATE AS date FROM (${trades}))
SELECT ticker, date, count(*) AS trade_count,
       last(price ORDER BY traded_at, tick_id) AS last_price, close,
       sum((price - high > 1e-9 OR low - price > 1e-9)::INT)::BIGINT AS outside_range,
       CASE WHEN close IS NULL THEN 'no_bar' WHEN outside_range > 0 THEN 'outside_range'
            WHEN abs(last_price - close) > abs(close) / 100 + 1e-9 THEN 'close_differs'
            ELSE 'agrees' END AS status
FROM trades LEFT JOIN (${current_bars}) bars USING (ticker, date)
GROUP BY ticker, date, close
