WITH peers AS (
    SELECT ticker, peer_group_id, date, simple_return AS move
    FROM (${returns}) moves JOIN listings USING (ticker)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, peer_group_id, count(*) AS shared_days,
       CASE WHEN max(a.move) - min(a.move) > 1e-9 AND max(b.move) - min(b.move) > 1e-9
            THEN corr(a.move, b.move) END AS correlation
FROM peers a JOIN peers b USING (peer_group_id, date)
WHERE a.ticker < b.ticker
GROUP BY ticker_a, ticker_b, peer_group_id
HAVING shared_days >= 60
