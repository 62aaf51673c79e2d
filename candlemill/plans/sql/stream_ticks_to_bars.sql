SELECT ticker, time_bucket(INTERVAL 5 MINUTE, traded_at) AS bar_start,
       first(price ORDER BY traded_at, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY traded_at, tick_id) AS close, sum(shares)::BIGINT AS volume,
       sum(price * shares) / sum(shares) AS vwap, count(*) AS trade_count
FROM (${trades}) GROUP BY ticker, bar_start
