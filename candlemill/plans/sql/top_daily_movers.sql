SELECT date, if(simple_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (
           PARTITION BY date, side ORDER BY round(abs(simple_return), 8) DESC, ticker
       ))::INT AS place,
       ticker, close, simple_return
FROM (${returns}) WHERE simple_return <> 0
QUALIFY place <= 10
