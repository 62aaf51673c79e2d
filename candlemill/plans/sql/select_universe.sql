WITH named AS (
    SELECT ticker, count(DISTINCT list_id) AS list_count FROM (${watchlist_entries}) GROUP BY ticker
)
SELECT * FROM (${current_bars}) bars JOIN named USING (ticker)
