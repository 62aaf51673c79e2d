SELECT source, ticker, date, open, high, low, close, volume
FROM (
    SELECT 'daily' AS source, * FROM (${complete_rows})
    UNION ALL BY NAME SELECT 'adjusted' AS source, * FROM (${adjust_prices})
    UNION ALL BY NAME SELECT 'files' AS source, * FROM (${parse_feed_files})
    UNION ALL BY NAME SELECT 'frames' AS source, * FROM (${flatten_feed_frames}) WHERE complete
)
