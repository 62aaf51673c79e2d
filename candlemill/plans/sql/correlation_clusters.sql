WITH RECURSIVE strong AS (
    SELECT ticker_a, ticker_b FROM (${peer_correlations}) WHERE correlation >= 0.6 - 1e-9
), links(ticker, other) AS MATERIALIZED (
    SELECT unnest([ticker_a, ticker_b]), unnest([ticker_b, ticker_a]) FROM strong
), reach(ticker, other) AS (
    SELECT ticker, ticker FROM listings
    UNION
    SELECT reach.ticker, links.other FROM reach JOIN links ON links.ticker = reach.other
)
SELECT ticker, min(other) AS cluster_ticker, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.ticker = reach.ticker) AS link_count
FROM reach GROUP BY ticker
