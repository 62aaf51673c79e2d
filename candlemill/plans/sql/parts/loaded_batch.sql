-- The same rows if all their closes are positive, else none.
SELECT * FROM (${daily_batch}) QUALIFY min(close) OVER () > 0
